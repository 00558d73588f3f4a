"""The upload store, partitioned by date so that time range queries can prune partitions.

Uploads can arrive weeks late. If files were written in arrival order, each would span such a wide
time range that its min/max statistics would be useless for data skipping.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daychain import schemas
from daychain.functions.dates import DAY_MS, epoch_day
from daychain.operators.prefilter import prefilter_by_keys
from daychain.operators.snapshots import cells_between
from daychain.sources.files import HadoopFiles
from daychain.sources.footers import ParquetFiles
from daychain.sources.parquet import DEFAULT_WRITE_OPTIONS, Storage, require_columns
from daychain.sources.scratch import materialize_and_count

PARTITION_COLUMN = "upload_date"

# The key includes the timestamp, so hot ids do not cause shuffle skew.
_KEY_COLUMNS = ["id", "ts_ms"]
_PARTITION_SCHEMA = schemas.schema_of(upload_date=schemas.DATE)
_STORE_SCHEMA = StructType([*schemas.CELLS, *_PARTITION_SCHEMA])
_EPOCH_DAY_EXPR = f"try_cast({epoch_day('ts_ms')} AS INT)"
_UPLOAD_DATE_EXPR = f"date_from_unix_date({_EPOCH_DAY_EXPR}) AS {PARTITION_COLUMN}"
# The range of epoch days that a DATE can represent.
_FIRST_DAY, _LAST_DAY = -(2**31), 2**31 - 1
# A batch with more distinct days than this is compared against the whole store.
_MOST_LISTED_DAYS = 10_000


def write_store(
    cells: DataFrame, path: str, storage: Storage = DEFAULT_WRITE_OPTIONS
) -> None:
    """Deduplicate ``cells`` and write them to the new directory ``path``, partitioned by UTC date.

    Large partitions are split across tasks and small ones are coalesced. Timestamps outside the
    DATE range go to the null partition.
    """
    _write_partitions(cells.dropDuplicates(_KEY_COLUMNS), path, storage, "error")


def add_to_store(
    cells: DataFrame, path: str, storage: Storage = DEFAULT_WRITE_OPTIONS
) -> DataFrame:
    """Append the cells that are not yet in the store, and return their keys and dates.

    Only the key columns of the affected partitions are read, and existing files are never modified.
    Concurrent writers are not supported.
    """
    cells = cells.select(*schemas.CELLS.names).to(schemas.CELLS)
    incoming_keys = cells.select(*_KEY_COLUMNS)
    days = (
        incoming_keys.selectExpr(_EPOCH_DAY_EXPR)
        .distinct()
        .limit(_MOST_LISTED_DAYS + 1)
        .collect()
    )
    partition_filter = (
        _build_days_filter([day for (day,) in days])
        if len(days) <= _MOST_LISTED_DAYS
        else "true"
    )
    existing_keys = prefilter_by_keys(
        _read_partitions(cells.sparkSession, path, partition_filter).select(
            *_KEY_COLUMNS
        ),
        incoming_keys,
    )
    new_keys, count = materialize_and_count(
        incoming_keys.distinct().join(existing_keys, _KEY_COLUMNS, "left_anti")
    )
    if count:
        _write_partitions(
            cells.join(new_keys, _KEY_COLUMNS).dropDuplicates(_KEY_COLUMNS),
            path,
            storage,
            "append",
        )
    return new_keys.selectExpr("*", _UPLOAD_DATE_EXPR)


def is_store(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains ``upload_date`` partition directories."""
    return HadoopFiles(spark).any_match(f"{path}/{PARTITION_COLUMN}=*")


def read_store(
    spark: SparkSession, path: str, min_ms: int | None = None, max_ms: int | None = None
) -> DataFrame:
    """Read the cells with ``min_ms <= ts_ms < max_ms``, including their ``upload_date``.

    Only partitions that overlap the range are read. A ``ValueError`` names any file in them that is
    corrupt, is missing a column or has a type mismatch.
    """
    return cells_between(
        _read_partitions(spark, path, _build_range_filter(min_ms, max_ms)),
        min_ms,
        max_ms,
    )


def get_store_version(
    spark: SparkSession, path: str, min_ms: int | None = None, max_ms: int | None = None
) -> str:
    """Return a fingerprint that changes when a partition overlapping the range gains cells."""
    return ParquetFiles(
        spark, path, _PARTITION_SCHEMA, _build_range_filter(min_ms, max_ms)
    ).version()


def flag_cells(
    stored_df: DataFrame, selected_df: DataFrame, flag_column: str
) -> DataFrame:
    """Flag the cells of ``stored_df`` that appear in ``selected_df``, whose keys must be unique."""
    flagged_df = stored_df.join(
        selected_df.selectExpr(*_KEY_COLUMNS, f"true AS {flag_column}"),
        _KEY_COLUMNS,
        "left",
    )
    return flagged_df.select(
        PARTITION_COLUMN, *schemas.CELLS.names, flag_column
    ).fillna({flag_column: False})


def _write_partitions(cells: DataFrame, path: str, storage: Storage, mode: str) -> None:
    dated_df = cells.selectExpr(*schemas.CELLS.names, _UPLOAD_DATE_EXPR)
    sorted_df = dated_df.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(
        PARTITION_COLUMN, "ts_ms"
    )
    sorted_df.write.options(**storage.options).parquet(
        path, mode, partitionBy=PARTITION_COLUMN
    )


def _read_partitions(spark: SparkSession, path: str, is_touched: str) -> DataFrame:
    require_columns(
        ParquetFiles(spark, path, _PARTITION_SCHEMA, is_touched), schemas.CELLS
    )
    return spark.read.schema(_STORE_SCHEMA).parquet(path).filter(is_touched)


def _build_range_filter(min_ms: int | None, max_ms: int | None) -> str:
    first_day = _FIRST_DAY - 1 if min_ms is None else min_ms // DAY_MS
    last_day = _LAST_DAY + 1 if max_ms is None else (max_ms - 1) // DAY_MS
    include_null_partition = first_day < _FIRST_DAY or last_day > _LAST_DAY
    return f"coalesce(unix_date({PARTITION_COLUMN}) BETWEEN {first_day}L AND {last_day}L, {include_null_partition})"


def _build_days_filter(days: list[int | None]) -> str:
    day_literals = ", ".join(str(day) for day in days if day is not None)
    in_predicate = (
        f"unix_date({PARTITION_COLUMN}) IN ({day_literals})"
        if day_literals
        else "false"
    )
    return f"IF({PARTITION_COLUMN} IS NULL, {None in days}, {in_predicate})"
