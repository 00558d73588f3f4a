"""Export time slices of the upload store. Ranges are in epoch milliseconds, end-exclusive."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daychain import schemas
from daychain.functions.dates import DAY_MS, epoch_day, midnight_ms
from daychain.operators.snapshots import newest_cells
from daychain.sources.files import HadoopFiles
from daychain.sources.parquet import DEFAULT_WRITE_OPTIONS, Storage
from daychain.sources.sequence_files import read_sequence_files, write_sequence_files
from daychain.sources.stages import list_finished_stages, is_finished, run_stage
from daychain.sources.store import (
    add_to_store,
    flag_cells,
    read_store,
    get_store_version,
    write_store,
)
from daychain.sources.text import read_text, write_text

SOURCE_FORMATS = ("sequence", "text")

_SLICES_SCHEMA = StructType(
    [*schemas.schema_of(slice_start=schemas.DATE), *schemas.CELLS]
)


def export_text(
    cells: DataFrame,
    min_ms: int,
    max_ms: int,
    output: str,
    *,
    max_file_bytes: int | None = None,
) -> DataFrame:
    """Write the latest payload per id in the range as Snappy text, and read it back.

    ``max_file_bytes`` limits the text per file, which bounds the work of each downstream task.
    """
    reports = newest_cells(cells, min_ms, max_ms).drop("ts_ms")
    write_text(
        reports,
        output,
        codec="snappy",
        payload_last=True,
        max_file_bytes=max_file_bytes,
    )
    return read_text(cells.sparkSession, output, schemas.REPORTS)


def export_sequence_files(
    cells: DataFrame, min_ms: int, max_ms: int, output: str
) -> DataFrame:
    """Write the latest payload per id in the range as SequenceFiles, and read them back."""
    write_sequence_files(newest_cells(cells, min_ms, max_ms), output)
    return read_sequence_files(cells.sparkSession, output)


def read_export(spark: SparkSession, source: str, source_format: str) -> DataFrame:
    """Read ``id`` and ``val`` from an export in one of the :data:`SOURCE_FORMATS`."""
    if source_format == "sequence":
        return read_sequence_files(spark, source)
    if source_format == "text":
        return read_text(spark, source, schemas.REPORTS)
    raise ValueError(
        f"the format must be one of {SOURCE_FORMATS}, not {source_format!r}"
    )


def partition_store(
    cells: DataFrame, store: str, *, storage: Storage = DEFAULT_WRITE_OPTIONS
) -> str:
    """Write the uploads to ``store`` partitioned by day, unless this stage has already completed.

    Returns the stage token.
    """
    write = partial(write_store, cells, store, storage)
    return run_stage(cells.sparkSession, [store], write).token


def append_uploads(
    cells: DataFrame, store: str, *, storage: Storage = DEFAULT_WRITE_OPTIONS
) -> DataFrame:
    """Append new uploads, including late-arriving ones, to the partitions of a completed ``store``.

    Deliveries may overlap. To recover from an interruption, retry the last one. Returns the
    ``id``, ``ts_ms`` and ``upload_date`` of the appended cells.
    """
    if not is_finished(HadoopFiles(cells.sparkSession), store):
        raise FileNotFoundError(f"there is no finished store at {store}")
    return add_to_store(cells, store, storage)


def store_workflow(
    cells: DataFrame,
    min_ms: int,
    max_ms: int,
    max_file_bytes: int,
    store: str,
    export: str,
    *,
    storage: Storage = DEFAULT_WRITE_OPTIONS,
) -> DataFrame:
    """Partition the uploads by day, then export a time range as text using partition pruning.

    To export another range, rerun with the same ``store`` and a new ``export``. A completed export
    is rebuilt only if :func:`append_uploads` has since appended to one of its partitions. Returns
    all stored cells with their ``upload_date`` and an ``exported`` flag.
    """
    spark = cells.sparkSession
    store_token = partition_store(cells, store, storage=storage)
    # Get the version before listing files, so that an append in between invalidates the export.
    version = get_store_version(spark, store, min_ms, max_ms)
    cells_in_range = read_store(spark, store, min_ms, max_ms)
    run_stage(
        spark,
        [export],
        partial(
            export_text,
            cells_in_range,
            min_ms,
            max_ms,
            export,
            max_file_bytes=max_file_bytes,
        ),
        parameters={
            "min_ms": min_ms,
            "max_ms": max_ms,
            "max_file_bytes": max_file_bytes,
        },
        after=f"{store_token}:{version}",
    )
    return flag_cells(
        read_store(spark, store), newest_cells(cells_in_range), "exported"
    )


def backfill(
    cells: DataFrame,
    origin: date,
    slice_days: int,
    output: str,
    *,
    max_slices: int | None = None,
) -> list[int]:
    """Export the entire store as Parquet partitioned by slice, and return the newly written slices.

    Slices are ``slice_days`` long and aligned to ``origin``. Each is identified by its first day as
    an epoch day, which is defined even for upload timestamps outside the valid date range.

    A run writes all its slices to ``<output>/<run>/first_day=<number>`` in a single pass, followed
    by a completion marker. The next run skips completed slices and overwrites the output of an
    interrupted run. ``max_slices`` limits a run to the earliest pending slices, so a failure loses
    less work. Their time bounds are pushed down to the scan.
    """
    if slice_days < 1:
        raise ValueError(f"a slice must be at least one day long, not {slice_days}")
    spark = cells.sparkSession
    slice_params = {
        "slice_days": slice_days,
        "offset": midnight_ms(origin) // DAY_MS % slice_days,
    }
    run_paths = [f"{output}/{name}" for name in list_finished_stages(spark, output)]
    if run_paths:
        # Validation only: writes nothing, but fails if the output used different slice parameters.
        run_stage(spark, run_paths[:1], lambda: None, parameters=slice_params)

    day = epoch_day("ts_ms")
    first_day_expr = (
        f"{day} - pmod({day} - {slice_params['offset']}, {slice_days}) AS first_day"
    )
    pending = cells.selectExpr("*", first_day_expr)
    if completed := [
        str(slice_id) for path in run_paths for slice_id in _list_slices(spark, path)
    ]:
        pending = pending.filter(f"first_day NOT IN ({', '.join(completed)})")
    bounds = F.expr("min(ts_ms) AS low"), F.expr("max(ts_ms) AS high")
    slices = pending.groupBy("first_day").agg(*bounds)
    if max_slices is not None:
        slices = slices.orderBy("first_day").limit(max_slices)
    min_ts, max_ts = slices.selectExpr("min(low)", "max(high)").first()
    if min_ts is None:
        return []

    latest = newest_cells(
        pending.filter(F.col("ts_ms").between(min_ts, max_ts)), per=["first_day"]
    )
    output_df = latest.selectExpr(
        "date_from_unix_date(try_cast(first_day AS INT)) AS slice_start", "*"
    )
    run_path = f"{output}/{len(run_paths):06d}"
    write = partial(output_df.write.parquet, run_path, partitionBy="first_day")
    run_stage(spark, [run_path], write, parameters=slice_params)
    return _list_slices(spark, run_path)


def read_backfill(spark: SparkSession, output: str) -> DataFrame:
    """Read the cells of all completed slices. ``slice_start`` is null if it overflows a date."""
    run_paths = [f"{output}/{name}" for name in list_finished_stages(spark, output)]
    return spark.read.schema(_SLICES_SCHEMA).parquet(
        *run_paths, recursiveFileLookup=True
    )


def _list_slices(spark: SparkSession, run_path: str) -> list[int]:
    name_parts = (name.partition("=") for name in HadoopFiles(spark).names_in(run_path))
    return sorted(
        int(value) for column, _, value in name_parts if column == "first_day"
    )
