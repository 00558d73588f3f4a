"""Read per-file metadata from Parquet footers on the executors.

Spark either infers a directory's schema from one file or merges all schemas, so it cannot detect
that some files are missing a column. This module reads every footer without decoding any rows.
"""

import json
import logging
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import DataType, MapType, NullType, StructField, StructType

from daychain.functions.quoting import literal
from daychain.schemas import BIGINT, STRING, schema_of
from daychain.sources.files import HadoopFiles
from daychain.sources.scratch import cached
from daychain.workers import add_package_to_worker_path

MAX_LAYOUTS = 1_000
MAX_ODD_FILES = 100_000

FILE_PATH = "_metadata.file_path"

_FOOTERS_SCHEMA = schema_of(
    file=STRING, row_count=BIGINT, layout=STRING, types=MapType(STRING, STRING)
)
_LISTING_COLUMNS = ("path", "modificationTime", "length", "content")
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"

# A Parquet file ends with the footer, its length (4 bytes, little-endian) and the magic number.
_FOOTER_LENGTH = ", ".join(
    f"substr(content, {offset}, 1)" for offset in (-5, -6, -7, -8)
)
_TAIL_BYTES = f"least(8 + bigint(conv(hex(concat({_FOOTER_LENGTH})), 16, 10)), length)"

log = logging.getLogger(__name__)


class FileLayout(NamedTuple):
    """A distinct file ``schema`` (None for invalid Parquet) and the first file that has it."""

    schema: StructType | None
    file: str

    @property
    def fields(self) -> list[StructField]:
        """The stored fields. Raises ``ValueError`` if the file has no readable schema."""
        if self.schema is None:
            raise ValueError(f"{self.file} is damaged or no Parquet file")
        return self.schema.fields

    def require(self, schema: StructType) -> None:
        """Raise ``ValueError`` if a column of ``schema`` is missing or has a different type."""
        stored_types = {
            field.name: field.dataType.simpleString() for field in self.fields
        }
        if missing := [name for name in schema.names if name not in stored_types]:
            raise ValueError(f"{self.file} has no column {', '.join(missing)}")
        for field in schema:
            if (actual := stored_types[field.name]) != (
                expected := field.dataType.simpleString()
            ):
                raise ValueError(
                    f"{self.file} stores {field.name} as {actual}, not {expected}"
                )


class FileGroup(NamedTuple):
    """A ``schema`` as in :class:`FileLayout`, and a SQL ``condition`` matching only its files."""

    schema: StructType | None
    condition: str


class ParquetFiles:
    """The data files at a directory, glob or file path, as listed by Spark's reader.

    ``partitioned_by`` declares the partition columns, which are otherwise inferred. Partitions that
    do not match the ``where`` predicate are pruned, so their files are never opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioned_by: Iterable[StructField] = (),
        where: str = "true",
    ):
        self._spark, self._path = spark, path
        listing_df = spark.read.format("binaryFile").load(path)
        for field in partitioned_by:
            # An empty table has no partition directories to infer the column from.
            value = (
                F.col(field.name) if field.name in listing_df.columns else F.lit(None)
            )
            listing_df = listing_df.withColumn(
                field.name, value.try_cast(field.dataType)
            )
        self._listing = listing_df.where(where)

    @property
    def partition_columns(self) -> list[StructField]:
        """The columns whose values come from partition directory names."""
        return [
            field
            for field in self._listing.schema
            if field.name not in _LISTING_COLUMNS
        ]

    def names(self, condition: str = "true") -> DataFrame:
        """Return the path of each ``file`` that matches a :class:`FileGroup` condition."""
        return self._listing.where(condition).selectExpr(f"{FILE_PATH} AS file")

    def version(self) -> str:
        """Return a fingerprint that changes when a file is added, removed or resized.

        Moving the whole table does not change it.
        """
        digest = "coalesce(bit_xor(xxhash64(_metadata.file_name, length)), 0)"
        return self._listing.selectExpr(
            f"concat(count(*), '-', hex({digest}))"
        ).first()[0]

    def footers(self) -> DataFrame:
        """Return each ``file`` with its ``row_count``, schema JSON (``layout``) and ``types``.

        ``types`` maps column names to SQL type names. All three are null for a corrupt file.

        If Arrow can open the files, tasks fetch only the tail of each. On other file systems Spark
        reads the whole file, which is slower and limited to files of up to 2 GiB.
        """
        add_package_to_worker_path(self._spark)
        file_expr = f"{FILE_PATH} AS file"
        first_row = self._listing.selectExpr(file_expr).first()
        if first_row is None or _arrow_can_open(first_row.file):
            tail_expr = "binary(NULL) AS tail"
        else:
            tail_expr = f"substr(content, -int({_TAIL_BYTES})) AS tail"
        return self._listing.selectExpr(file_expr, tail_expr).mapInArrow(
            _describe_files, _FOOTERS_SCHEMA
        )

    def layouts(self) -> list[FileLayout]:
        """Return the distinct file schemas, ordered by the first file path of each."""
        if HadoopFiles(self._spark).is_file(self._path):
            # Spark infers the schema from one footer, which is sufficient for a single file.
            return [FileLayout(self._spark.read.parquet(self._path).schema, self._path)]
        layouts_df = self.footers().groupBy("layout").agg(F.expr("min(file) AS file"))
        layout_rows = _collect_layouts(layouts_df.orderBy("file"))
        return [
            FileLayout(layout and _parse_schema(layout), file)
            for layout, file in layout_rows
        ]

    def groups(self) -> list[FileGroup]:
        """Group the files by schema, most common first.

        The largest group is selected by excluding the others, so only the paths of outlier files
        are collected. Raises ``ValueError`` if there are more than :data:`MAX_ODD_FILES` outliers.
        """
        with cached(self.footers().select("layout", "file")) as footers_df:
            counts_df = footers_df.groupBy("layout").count()
            layout_counts = _collect_layouts(
                counts_df.orderBy(F.desc("count"), "layout")
            )
            if sum(count for _, count in layout_counts[1:]) > MAX_ODD_FILES:
                raise ValueError(
                    f"over {MAX_ODD_FILES} files are odd; take {self._path} in parts"
                )
            files_by_layout = {layout: [] for layout, _ in layout_counts[1:]}
            if files_by_layout:
                outliers_df = footers_df.where(
                    ~F.col("layout").eqNullSafe(layout_counts[0].layout)
                )
                files_by_layout |= (
                    outliers_df.groupBy("layout").agg(F.collect_list("file")).collect()
                )
        conditions = [_file_filter(files) for files in files_by_layout.values()]
        default_condition = f"NOT ({' OR '.join(['false', *conditions])})"
        return [
            FileGroup(layout and _parse_schema(layout), condition)
            for (layout, _), condition in zip(
                layout_counts, [default_condition, *conditions]
            )
        ]


def validate_schema_on_read(scan_df: DataFrame, path: str) -> DataFrame:
    """Make a scan of ``path`` fail on a schema mismatch, naming the offending file.

    Use this when files cannot be listed in advance, as in a stream. The task that reads a file's
    first row also fetches its footer; no data columns are sent to Python. If Arrow cannot access
    the file system, log a warning and return ``scan_df`` unvalidated.
    """
    spark = scan_df.sparkSession
    schema = scan_df.schema
    if not _is_arrow_accessible(HadoopFiles(spark).qualified(path)):
        log.warning(
            "Arrow cannot open %s, so columns that a file lacks are read as null", path
        )
        return scan_df

    def validate_files(files: pa.Array) -> pa.Array:
        for file in files.drop_null().to_pylist():
            layout = _describe(_fetch_tail(file)).get("layout")
            FileLayout(layout and _parse_schema(layout), file).require(schema)
        return pa.repeat(True, len(files))

    add_package_to_worker_path(spark)
    # Nondeterministic, so Spark cannot push down later filters that may drop a file's first row.
    validate_udf = F.arrow_udf(validate_files, "boolean").asNondeterministic()
    return scan_df.where(
        validate_udf(F.expr(f"IF(_metadata.row_index = 0, {FILE_PATH}, NULL)"))
    )


def _collect_layouts(layouts_df: DataFrame) -> list[Row]:
    layout_rows = layouts_df.limit(MAX_LAYOUTS + 1).collect()
    if len(layout_rows) > MAX_LAYOUTS:
        raise ValueError(
            f"files with over {MAX_LAYOUTS} different schemas are not one table"
        )
    return layout_rows


def _file_filter(files: Iterable[str]) -> str:
    return f"{FILE_PATH} IN ({', '.join(map(literal, files))})"


def _arrow_can_open(uri: str) -> bool:
    try:
        _open(uri).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def _is_arrow_accessible(uri: str) -> bool:
    parsed_uri = urlsplit(uri)
    try:
        _resolve(f"{parsed_uri.scheme}://{parsed_uri.netloc}/")
    except (OSError, pa.ArrowException):
        return False
    return True


def _resolve(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open(uri: str) -> pa.NativeFile:
    fs, path = _resolve(uri)
    return fs.open_input_file(path)


def _fetch_tail(uri: str) -> bytes:
    with _open(uri) as file:
        size = file.size()
        footer_length = int.from_bytes(file.read_at(4, max(size - 8, 0)), "little")
        tail_length = min(footer_length + 8, size)
        return file.read_at(tail_length, size - tail_length)


def _describe_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        footers = [
            {"file": file, **_describe(_fetch_tail(file) if tail is None else tail)}
            for file, tail in zip(batch["file"].to_pylist(), batch["tail"].to_pylist())
        ]
        yield pa.RecordBatch.from_pylist(
            footers, schema=to_arrow_schema(_FOOTERS_SCHEMA)
        )


def _describe(tail: bytes) -> dict:
    try:
        footer = pq.read_metadata(pa.BufferReader(tail))
    except (OSError, pa.ArrowException):
        return {}
    if spark_schema_json := (footer.metadata or {}).get(_SPARK_SCHEMA_KEY):
        schema = _parse_schema(spark_schema_json)
    else:
        fields = footer.schema.to_arrow_schema()
        schema = StructType(
            [StructField(field.name, _to_spark_type(field.type)) for field in fields]
        )
    types = {field.name: field.dataType.simpleString() for field in schema}
    return {"row_count": footer.num_rows, "layout": schema.json(), "types": types}


@lru_cache(maxsize=64)
def _parse_schema(text: str | bytes) -> StructType:
    return StructType.fromJson(json.loads(text))


def _to_spark_type(kind: pa.DataType) -> DataType:
    """Convert an Arrow type to its Spark type, or to ``void`` if there is no exact equivalent."""
    try:
        return from_arrow_type(kind, prefer_timestamp_ntz=True)
    except PySparkTypeError:
        return NullType()
