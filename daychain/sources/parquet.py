"""Read, write and validate Parquet tables with declared schemas."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, NullType, StructField, StructType

from daychain.functions.quoting import identifier, literal
from daychain.sources.files import MIB
from daychain.sources.footers import ParquetFiles

# Legacy exports add this prefix to the name of every extracted column.
LEGACY_PREFIX = "t::"

# Maps one sample file per distinct schema to its stored fields, keyed by unprefixed name.
_FileSchemas = dict[str, dict[str, StructField]]


@dataclass(frozen=True)
class Storage:
    """Parquet writer settings. Sizes are in bytes."""

    codec: str = "snappy"
    row_group_size: int = 128 * MIB
    page_size: int = 1 * MIB
    dictionary: bool = True

    @property
    def options(self) -> dict:
        """These settings as ``DataFrameWriter`` options."""
        return {
            "compression": self.codec,
            "parquet.block.size": self.row_group_size,
            "parquet.page.size": self.page_size,
            "parquet.enable.dictionary": self.dictionary,
        }


DEFAULT_WRITE_OPTIONS = Storage()
# Tables that store hashes use larger row groups than tables that store payloads.
METADATA_WRITE_OPTIONS = Storage(row_group_size=512 * MIB)


def write_parquet(
    rows: DataFrame, path: str, storage: Storage = DEFAULT_WRITE_OPTIONS
) -> DataFrame:
    """Write ``rows`` to the new directory ``path`` and return a DataFrame that reads from it."""
    rows.write.options(**storage.options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Sequence[str] | None = None,
    *,
    by_position: bool = False,
) -> DataFrame:
    """Read ``columns`` of a table (all by default) with the names and types in ``schema``.

    Columns are resolved by name. Use ``by_position`` if all files share the same alternative column
    names. A directory may mix files with and without the legacy prefix.

    The executors first read every footer. A ``ValueError`` names any file that is invalid Parquet,
    is missing a requested column, or stores it with a different type than the other files. Spark
    would otherwise fill a missing column with nulls, and the job would silently write wrong counts.
    """
    requested = schema.names if columns is None else columns
    if undeclared := [name for name in requested if name not in schema.names]:
        raise ValueError(f"the declared schema has no column {', '.join(undeclared)}")
    file_schemas = _get_file_schemas(ParquetFiles(spark, path))
    if not file_schemas:
        raise ValueError(f"there are no files at {path}")
    if by_position:
        file_schemas = _rename_by_position(file_schemas, schema.names)
    for file, stored_fields in file_schemas.items():
        if missing := [name for name in requested if name not in stored_fields]:
            raise ValueError(f"{file} has no column {', '.join(missing)}")

    variants = {
        name: _get_field_variants(file_schemas, schema[name]) for name in requested
    }

    def build_column_expr(name: str) -> str:
        values = ", ".join(
            _cast_to_declared_type(field, schema[name]) for field in variants[name]
        )
        return f"coalesce({values}) AS {identifier(name)}"

    stored_schema = StructType(
        [field for fields in variants.values() for field in fields]
    )
    return (
        spark.read.schema(stored_schema)
        .parquet(path)
        .selectExpr(*map(build_column_expr, requested))
    )


def require_columns(files: ParquetFiles, schema: StructType) -> None:
    """Raise ``ValueError``, naming the file, if a column of ``schema`` is missing or mistyped.

    Use this for tables that are scanned as is, without prefix stripping or type casts.
    """
    for layout in files.layouts():
        layout.require(schema)


def audit_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Validate each ``file`` against ``schema`` and return its ``row_count`` and ``verdict``.

    The verdict is ``ok``, ``unreadable``, or a list of ``missing:NAME`` and ``type:NAME`` errors in
    schema order. The legacy prefix, nullability and extra columns are ignored.
    """
    files = ParquetFiles(spark, path)
    partition_names = {field.name for field in files.partition_columns}

    def build_error_expr(field: StructField) -> str:
        name = field.name
        expected = literal(field.dataType.simpleString())
        plain, prefixed = (
            f"types[{literal(prefix + name)}]" for prefix in ("", LEGACY_PREFIX)
        )
        return f"""CASE WHEN coalesce({plain}, {prefixed}) IS NULL THEN {literal(f"missing:{name}")}
            WHEN {plain} != {expected} OR {prefixed} != {expected} THEN {literal(f"type:{name}")} END"""

    concat_args = [
        "','",
        *(
            build_error_expr(field)
            for field in schema
            if field.name not in partition_names
        ),
    ]
    errors_expr = f"coalesce(nullif(concat_ws({', '.join(concat_args)}), ''), 'ok')"
    verdict_expr = f"IF(types IS NULL, 'unreadable', {errors_expr}) AS verdict"
    return files.footers().selectExpr("file", "row_count", verdict_expr)


def index_by_unprefixed_name(fields: Iterable[StructField]) -> dict[str, StructField]:
    """Index ``fields`` by name, with the legacy prefix stripped from the keys."""
    return {field.name.removeprefix(LEGACY_PREFIX): field for field in fields}


def unwrap_legacy_list(field: StructField) -> tuple[str, DataType]:
    """Return a column's expression and type, unwrapping legacy arrays of single-field structs."""
    column_expr = identifier(field.name)
    data_type = field.dataType
    element_type = data_type.elementType if isinstance(data_type, ArrayType) else None
    if isinstance(element_type, StructType) and len(element_type) == 1:
        return f"{column_expr}.{identifier(element_type.names[0])}", ArrayType(
            element_type[0].dataType
        )
    return column_expr, data_type


def _get_file_schemas(files: ParquetFiles) -> _FileSchemas:
    return {
        layout.file: index_by_unprefixed_name(
            [*layout.fields, *files.partition_columns]
        )
        for layout in files.layouts()
    }


def _rename_by_position(
    file_schemas: _FileSchemas, names: Sequence[str]
) -> _FileSchemas:
    first_file = next(iter(file_schemas))
    for file, fields in file_schemas.items():
        if list(fields) != list(file_schemas[first_file]):
            raise ValueError(f"{file} does not have the same columns as {first_file}")
    return {
        file: dict(zip(names, fields.values())) for file, fields in file_schemas.items()
    }


def _get_field_variants(
    file_schemas: _FileSchemas, declared: StructField
) -> list[StructField]:
    """Return one field per stored name of a column; each must have the same type in all files."""

    def get_type(file: str) -> str:
        return file_schemas[file][declared.name].dataType.simpleString()

    # Sort files with the declared type first, so that errors name the mismatched files.
    reference_files = {}
    for file in sorted(
        file_schemas,
        key=lambda file: get_type(file) != declared.dataType.simpleString(),
    ):
        reference = reference_files.setdefault(
            file_schemas[file][declared.name].name, file
        )
        if get_type(file) != get_type(reference):
            raise ValueError(
                f"{file} stores {declared.name} as {get_type(file)}, not {get_type(reference)}"
            )
    fields = (file_schemas[file][declared.name] for file in reference_files.values())
    # Let Spark convert types that have no exact equivalent, such as unsigned integers.
    return [
        (
            StructField(field.name, declared.dataType)
            if field.dataType == NullType()
            else field
        )
        for field in fields
    ]


def _cast_to_declared_type(stored: StructField, declared: StructField) -> str:
    target_type = declared.dataType.simpleString()
    if stored.dataType.simpleString() == target_type:
        return identifier(stored.name)
    return f"CAST({unwrap_legacy_list(stored)[0]} AS {target_type})"
