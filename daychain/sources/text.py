"""Read and write unquoted tab-separated text.

Values are not quoted or escaped, which keeps JSON payloads readable. As a trade-off, delimiters
inside a value are replaced with spaces, and nulls are indistinguishable from empty strings. Arrays,
maps and structs are JSON-encoded and round-trip exactly. With a schema sidecar file, all columns
can be encoded that way.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from daychain.functions.nested import decode_json, encode_json, is_nested
from daychain.functions.quoting import identifier, literal
from daychain.schemas import BIGINT, LINES
from daychain.sources.files import HadoopFiles

SCHEMA_FILE = "_schema.json"

# Column metadata key that marks a column as JSON-encoded in the schema sidecar file.
_JSON_METADATA_KEY = "daychain.json"

_TAB = "chr(9)"
_LINE_FEED = "chr(10)"
_CARRIAGE_RETURN = "chr(13)"


def write_text(
    df: DataFrame,
    path: str,
    *,
    codec: str = "none",
    payload_last: bool = False,
    max_file_bytes: int | None = None,
) -> None:
    """Write one line per row to the new directory ``path``, preserving any ordering of ``df``.

    With ``payload_last``, the last column keeps its tabs, since readers take the rest of the line.

    A compressed file must be read by a single task. ``max_file_bytes`` caps the uncompressed size
    of each file, unless it contains only one line. Each task then writes its first file to
    ``part=1``, its second to ``part=2`` and so on, and file names no longer reflect row order.
    """
    *leading, last = df.schema
    field_exprs = [
        *map(_encode_field, leading),
        _encode_field(last, keep_tabs=payload_last),
    ]
    lines_df = df.selectExpr(f"concat_ws({_TAB}, {', '.join(field_exprs)}) AS line")
    if max_file_bytes is None:
        writer = lines_df.write
    else:
        writer = lines_df.withColumn(
            "part", _assign_file_number(max_file_bytes)
        ).write.partitionBy("part")
    writer.text(path, compression=codec)


def write_typed_text(
    df: DataFrame, path: str, *, exact: bool = False, **options
) -> None:
    """Write ``df`` with :func:`write_text` and add a schema sidecar file.

    With ``exact``, every value is JSON-encoded and only nulls are written as empty fields.
    Delimiters, empty strings, binary values and timestamps then round-trip in any session time zone.
    """
    if exact:
        alias_kwargs = {"metadata": {_JSON_METADATA_KEY: True}}
        df = df.select(
            [F.col(identifier(name)).alias(name, **alias_kwargs) for name in df.columns]
        )
    write_text(df, path, **options)
    HadoopFiles(df.sparkSession).write_text(f"{path}/{SCHEMA_FILE}", df.schema.json())


def read_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a directory or glob of optionally compressed text files using ``schema``."""
    return split_lines(read_lines(spark, path), schema)


def read_typed_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory written by :func:`write_typed_text`."""
    return read_text(spark, path, _read_stored_schema(spark, path))


def inspect_typed_text(spark: SparkSession, path: str) -> DataFrame:
    """Validate typed text, returning each ``raw_line`` with its parsed ``row`` and ``faults``.

    ``faults`` is ``fields:N`` if the field count is wrong. Otherwise it is a comma-separated list
    of ``type:NAME`` for each value that cannot be fully parsed. JSON values must match the writer's
    serialization exactly.
    """
    schema = _read_stored_schema(spark, path)

    def build_error_expr(index: int, column: StructField) -> str:
        field = f"fields[{index}]"
        value = f"row.{identifier(column.name)}"
        is_valid = f"{value} IS NOT NULL"
        if _is_json(column):
            is_valid = f"{encode_json(value, column.dataType)} = {field}"
        return f"IF({field} = '' OR {is_valid}, NULL, {literal(f'type:{column.name}')})"

    value_exprs = ", ".join(
        _decode_field(index, column) for index, column in enumerate(schema)
    )
    error_exprs = ", ".join(
        build_error_expr(index, column) for index, column in enumerate(schema)
    )
    faults_expr = f"""IF(size(fields) = {len(schema)}, concat_ws(',', {error_exprs}),
                    concat('fields:', size(fields))) AS faults"""
    # explode() blocks predicate pushdown, so later filters do not make Spark parse values again.
    return (
        _split_fields(read_lines(spark, path), -1)
        .selectExpr("*", f"explode(array(struct({value_exprs}))) AS row")
        .selectExpr("raw_line", "row", faults_expr)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory or glob of text files as ``raw_line`` rows, including blank lines."""
    return spark.read.schema(LINES).text(path, recursiveFileLookup=True)


def split_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Split ``raw_line`` into the columns of ``schema``; the last takes the rest of the line.

    Empty, missing or unparseable fields become null, so malformed lines never fail the job.
    """
    column_exprs = [_decode_field(index, column) for index, column in enumerate(schema)]
    return _split_fields(lines_df, len(schema)).selectExpr(*column_exprs)


def inspect_lines(lines_df: DataFrame) -> DataFrame:
    """Split export lines into ``id`` and ``val``, reporting any format error in ``status``."""
    return _split_fields(lines_df, 2).selectExpr(
        _decode_field(0, StructField("id", StringType())),
        _decode_field(1, StructField("val", StringType())),
        """CASE WHEN raw_line = '' THEN 'blank'
                WHEN size(fields) = 1 THEN 'no_tab'
                WHEN get(fields, 0) = '' THEN 'no_id'
                WHEN get(fields, 1) = '' THEN 'no_payload'
                ELSE 'ok' END AS status""",
    )


def _read_stored_schema(spark: SparkSession, path: str) -> StructType:
    return StructType.fromJson(
        json.loads(HadoopFiles(spark).read_text(f"{path}/{SCHEMA_FILE}"))
    )


def _is_json(column: StructField) -> bool:
    return is_nested(column.dataType) or _JSON_METADATA_KEY in column.metadata


def _assign_file_number(max_file_bytes: int) -> Column:
    """Assign each ``line`` a file number within its task. Only line sizes are sent to Python."""
    if max_file_bytes < 1:
        raise ValueError(
            f"a file must be allowed at least one byte, not {max_file_bytes}"
        )

    def compute_file_numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_count, max_offset = 0, 0
        for batch in batches:
            offsets = np.concatenate([[0], batch.to_numpy().cumsum(dtype=np.int64)])
            starts_file = np.zeros(len(batch), np.int64)
            index = 0
            while (
                index := max(index, offsets[1:].searchsorted(max_offset, "right"))
            ) < len(batch):
                starts_file[index], max_offset = 1, int(offsets[index]) + max_file_bytes
                index += 1
            yield pa.array(file_count + starts_file.cumsum())
            file_count = file_count + starts_file.sum()
            max_offset = max_offset - int(offsets[-1])

    return F.arrow_udf(compute_file_numbers, BIGINT).asNondeterministic()(
        F.expr("octet_length(line) + 1L")
    )


def _encode_field(column: StructField, keep_tabs: bool = False) -> str:
    if _is_json(column):
        return f"coalesce({encode_json(identifier(column.name), column.dataType)}, '')"
    text_expr = f"CAST({identifier(column.name)} AS STRING)"
    delimiters = [_LINE_FEED, _CARRIAGE_RETURN] + ([] if keep_tabs else [_TAB])
    for delimiter in delimiters:
        text_expr = f"replace({text_expr}, {delimiter}, ' ')"
    return f"coalesce({text_expr}, '')"


def _split_fields(lines_df: DataFrame, limit: int) -> DataFrame:
    return lines_df.selectExpr(
        "raw_line", f"split(raw_line, {_TAB}, {limit}) AS fields"
    )


def _decode_field(index: int, column: StructField) -> str:
    text_expr = f"nullif(get(fields, {index}), '')"
    if _is_json(column):
        return f"{decode_json(text_expr, column.dataType)} AS {identifier(column.name)}"
    return f"try_cast({text_expr} AS {column.dataType.simpleString()}) AS {identifier(column.name)}"
