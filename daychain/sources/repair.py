"""Load a Parquet export with schema drift, using only lossless casts and explicit defaults.

A single scan allows only one type per column and fills missing columns with nulls. This module
groups files by footer schema and scans each group with its own schema. Group predicates are applied
to the file listing, so each scan opens only its own files.
"""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, NullType, StructField, StructType

from daychain.functions.nested import decode_json, encode_json
from daychain.functions.quoting import identifier, literal
from daychain.sources.footers import FILE_PATH, ParquetFiles
from daychain.sources.parquet import index_by_unprefixed_name, unwrap_legacy_list

UNREADABLE = "unreadable"


class _ColumnConversion(NamedTuple):
    """SQL expressions for a column's converted ``value`` and its ``fault`` (null on success)."""

    value: str
    fault: str = "NULL"


def read_with_repair(
    spark: SparkSession,
    path: str,
    schema: StructType,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Return each record's ``file``, ``faults``, original JSON (``stored``) and repaired ``row``.

    The legacy prefix is stripped. A value of a different type is accepted if it survives a
    round-trip cast, so ``'7'`` and ``7.0`` become 7, while ``'07'`` and ``7.5`` are flagged as
    ``type:NAME``. A missing column is filled from ``defaults``, which holds JSON values, or flagged
    as ``missing:NAME`` if it has no default. Errors in ``faults`` are comma-separated.

    An invalid Parquet file produces a single row with the error ``unreadable`` and no values.
    """
    default_exprs = _build_default_exprs(spark, schema, defaults or {})
    files = ParquetFiles(spark, path)
    groups = files.groups()
    is_unreadable = next(
        (group.condition for group in groups if group.schema is None), "false"
    )
    group_dfs = [
        files.names(is_unreadable).selectExpr(
            "file",
            f"{literal(UNREADABLE)} AS faults",
            "string(NULL) AS stored",
            f"{_typed_null(schema)} AS row",
        )
    ]
    for stored_schema, condition in groups:
        if stored_schema is not None:
            fields = _get_scan_fields(
                [*stored_schema, *files.partition_columns], schema
            )
            scan_df = (
                spark.read.schema(StructType(fields)).parquet(path).filter(condition)
            )
            group_dfs.append(_repair_rows(scan_df, schema, default_exprs))
    return reduce(DataFrame.union, group_dfs)


def _build_default_exprs(
    spark: SparkSession, schema: StructType, defaults: Mapping[str, object]
) -> dict[str, str]:
    """Build a SQL expression for each default, raising ``ValueError`` on a type mismatch."""
    if undeclared := [name for name in defaults if name not in schema.names]:
        raise ValueError(f"the declared schema has no column {', '.join(undeclared)}")
    default_exprs = {}
    for name, value in defaults.items():
        data_type = schema[name].dataType
        default_exprs[name] = decode_json(literal(json.dumps(value)), data_type)
        if value is None:
            default_exprs[name] = _typed_null(data_type)
        elif spark.range(1).filter(f"{default_exprs[name]} IS NOT NULL").isEmpty():
            raise ValueError(
                f"the default of {name}, {value!r}, is no {data_type.simpleString()}"
            )
    return default_exprs


def _get_scan_fields(
    stored_fields: Sequence[StructField], schema: StructType
) -> list[StructField]:
    """Return the fields to scan, letting Spark convert types that have no exact equivalent."""
    fields = []
    for name, field in index_by_unprefixed_name(stored_fields).items():
        if field.dataType != NullType():
            fields.append(field)
        elif name in schema.names:
            fields.append(StructField(field.name, schema[name].dataType))
    return fields


def _repair_rows(
    scan_df: DataFrame, schema: StructType, default_exprs: Mapping[str, str]
) -> DataFrame:
    stored_fields = index_by_unprefixed_name(scan_df.schema)

    def build_conversion(declared: StructField) -> _ColumnConversion:
        if declared.name in stored_fields:
            return _convert_column(scan_df, stored_fields[declared.name], declared)
        if declared.name in default_exprs:
            return _ColumnConversion(default_exprs[declared.name])
        return _ColumnConversion(
            _typed_null(declared.dataType), literal(f"missing:{declared.name}")
        )

    conversions = {field.name: build_conversion(field) for field in schema}
    value_exprs = ", ".join(
        f"{value} AS {identifier(name)}" for name, (value, _) in conversions.items()
    )
    error_exprs = ", ".join(f"string({error})" for _, error in conversions.values())
    return scan_df.selectExpr(
        f"{FILE_PATH} AS file",
        f"concat_ws(',', {error_exprs}) AS faults",
        f"{encode_json('struct(*)', scan_df.schema)} AS stored",
        f"struct({value_exprs}) AS row",
    )


def _convert_column(
    scan_df: DataFrame, stored: StructField, declared: StructField
) -> _ColumnConversion:
    target_type = declared.dataType.simpleString()
    if stored.dataType.simpleString() == target_type:
        return _ColumnConversion(identifier(stored.name))
    value, source_type = unwrap_legacy_list(stored)
    if source_type.simpleString() == target_type:
        return _ColumnConversion(value)

    converted = f"try_cast({value} AS {target_type})"
    round_tripped = f"try_cast({converted} AS {source_type.simpleString()})"
    try:
        scan_df.selectExpr(round_tripped)
    except AnalysisException:
        # The types are incompatible, so only nulls can be converted.
        converted, round_tripped = _typed_null(declared.dataType), _typed_null(
            source_type
        )
    # Compare as JSON because Spark does not support equality on maps.
    is_lossless = f"{encode_json(round_tripped, source_type)} <=> {encode_json(value, source_type)}"
    return _ColumnConversion(
        converted, f"IF({is_lossless}, NULL, {literal(f'type:{declared.name}')})"
    )


def _typed_null(data_type: DataType) -> str:
    """Return a null expression of ``data_type``, even if its field names are invalid in a CAST."""
    return decode_json("string(NULL)", data_type)
