"""Strict JSON parsing and field extraction."""

from collections.abc import Sequence

from daychain.functions.quoting import literal

# Casting to this type checks whether a value is an object without the cost of converting it.
ANY_OBJECT = "struct<>"


def parse_wrapped_json(text: str) -> str:
    """Parse ``text`` into a variant for :func:`get_json_field` and :func:`is_single_json_value`.

    Spark's parser rejects invalid syntax and duplicate keys, but ignores trailing content after the
    first complete value, such as a second concatenated upload. To detect this, the text is wrapped
    in an array whose second element is the text's own hash, which the text cannot forge.
    """
    return f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"


def is_single_json_value(wrapped_json: str, text: str) -> str:
    """Check whether ``text`` was exactly one JSON value; null if parsing failed."""
    return f"try_variant_get({wrapped_json}, '$[1]', 'bigint') = xxhash64({text})"


def get_json_field(
    wrapped_json: str, keys: Sequence[str], as_type: str = "variant"
) -> str:
    """Extract the value at the path ``keys``; null if it is missing or has an incompatible type."""
    path = "$[0]" + "".join(f'["{key}"]' for key in keys)
    return f"try_variant_get({wrapped_json}, {literal(path)}, {literal(as_type)})"


def parse_strict_int(value: str, default: int | None = None) -> str:
    """Parse a variant holding a JSON integer or an integer string as a 32-bit integer.

    Returns ``default`` for a missing or empty value, and null for anything else. A plain cast would
    also accept ``2.0``, ``true``, ``"+2"`` and ``" 2"``.
    """
    return f"""CASE
        WHEN schema_of_variant({value}) = 'BIGINT' THEN try_cast({value} AS INT)
        WHEN coalesce(string({value}), '') = '' THEN {"NULL" if default is None else default}
        WHEN schema_of_variant({value}) = 'STRING' AND NOT string({value}) RLIKE '[^-0-9]'
            THEN try_cast({value} AS INT)
    END"""
