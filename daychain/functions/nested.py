"""Lossless serialisation of arrays, maps and structs to and from single-line JSON.

JSON escapes tabs and line breaks, and distinguishes null, empty and missing values. Object keys
must be strings, so maps with other key types are encoded as arrays of ``key``/``value`` entries.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from daychain.functions.quoting import identifier, literal

# By default, Spark writes timestamps in the session time zone with only millisecond precision, and
# cannot read very long strings back.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "maxStringLen": str(2**31 - 1),
}
_JSON_OPTIONS_SQL = f"map({', '.join(literal(text) for pair in _JSON_OPTIONS.items() for text in pair)})"


def is_nested(data_type: DataType) -> bool:
    """Check whether ``data_type`` is an array, map or struct."""
    return isinstance(data_type, ArrayType | MapType | StructType)


def encode_nested(value: str, data_type: DataType) -> str:
    """Serialise a nested ``value`` of type ``data_type`` to JSON, preserving null."""
    return f"to_json({_convert_maps(value, data_type, _json_compatible_type(data_type))}, {_JSON_OPTIONS_SQL})"


def decode_nested(text: str, data_type: DataType) -> str:
    """Deserialise the output of :func:`encode_nested`; malformed values become null."""
    json_type = _json_compatible_type(data_type)
    return _convert_maps(
        f"from_json({text}, {literal(json_type.json())}, {_JSON_OPTIONS_SQL})",
        json_type,
        data_type,
    )


def encode_json(value: str, data_type: DataType) -> str:
    """Serialise a value of any type to JSON, in the same format as :func:`encode_nested`."""
    if is_nested(data_type):
        return encode_nested(value, data_type)
    # to_json requires a nested type. Trimming is safe: no scalar starts or ends with a bracket.
    json_array = encode_nested(f"array({value})", ArrayType(data_type))
    return f"IF({value} IS NULL, NULL, btrim({json_array}, '[]'))"


def decode_json(text: str, data_type: DataType) -> str:
    """Deserialise the output of :func:`encode_json`; malformed values become null."""
    if is_nested(data_type):
        return decode_nested(text, data_type)
    decoded_array = decode_nested(f"concat('[', {text}, ']')", ArrayType(data_type))
    return f"get({decoded_array}, 0)"


def _json_compatible_type(data_type: DataType) -> DataType:
    """Recursively replace map types that have non-string keys with arrays of entries."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_json_compatible_type(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _json_compatible_type(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, MapType) and isinstance(data_type.keyType, StringType):
        return MapType(data_type.keyType, _json_compatible_type(data_type.valueType))
    return (
        _json_compatible_type(_map_entries_type(data_type))
        if isinstance(data_type, MapType)
        else data_type
    )


def _map_entries_type(map_type: MapType) -> ArrayType:
    return ArrayType(
        StructType().add("key", map_type.keyType).add("value", map_type.valueType)
    )


def _convert_maps(
    value: str, source: DataType, target: DataType, depth: int = 0
) -> str:
    """Convert ``value`` between two types that differ only in using maps or arrays of entries."""
    if source.simpleString() == target.simpleString():
        return value
    if isinstance(source, MapType):
        return _convert_maps(
            f"map_entries({value})", _map_entries_type(source), target, depth
        )
    if isinstance(target, MapType):
        entries = _convert_maps(value, source, _map_entries_type(target), depth)
        return f"map_from_entries(filter({entries}, pair -> pair.key IS NOT NULL))"
    if isinstance(source, ArrayType):
        lambda_var = f"element_{depth}"
        element = _convert_maps(
            lambda_var, source.elementType, target.elementType, depth + 1
        )
        return f"transform({value}, {lambda_var} -> {element})"
    struct_args = []
    for source_field, target_field in zip(source, target):
        field_expr = _convert_maps(
            f"{value}.{identifier(source_field.name)}",
            source_field.dataType,
            target_field.dataType,
            depth,
        )
        struct_args += [literal(target_field.name), field_expr]
    return f"IF({value} IS NULL, NULL, named_struct({', '.join(struct_args)}))"
