"""Parse payloads once and validate them. Malformed payloads never fail a job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daychain.functions.json_values import (
    parse_strict_int,
    is_single_json_value,
    get_json_field,
    parse_wrapped_json,
)
from daychain.functions.payload import DEFAULT_LAYOUT, Layout, payload_fields
from daychain.functions.quoting import alias_expressions
from daychain.functions.validity import ValidationProfile


def with_columns_no_pushdown(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns that downstream filters can use without recomputing them.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    parse each payload several times. Using a generator blocks this predicate pushdown.
    """
    return df.selectExpr(
        "*", f"inline(array(struct({', '.join(alias_expressions(**expressions))})))"
    )


def parse_reports(
    reports: DataFrame, fields: Sequence[str] = (), layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Parse ``val``, adding ``doc``, ``payload_version`` and a column for each of ``fields``.

    A payload must be a single JSON object with no duplicate keys and an integer version;
    otherwise ``payload_version`` is null. The available fields are listed in
    :func:`daychain.functions.payload.payload_fields`.
    """
    version = f"IF({is_single_json_value('doc', 'val')}, {parse_strict_int(get_json_field('doc', ['version']))}, NULL)"
    parsed = with_columns_no_pushdown(reports, doc=parse_wrapped_json("val"))
    parsed = parsed.selectExpr("*", f"{version} AS payload_version")
    if not fields:
        return parsed
    field_exprs = payload_fields(layout)
    return with_columns_no_pushdown(
        parsed, **{field: field_exprs[field] for field in fields}
    )


def check_reports(
    reports: DataFrame,
    profile: ValidationProfile,
    fields: Sequence[str] = (),
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Run :func:`parse_reports` and add the profile's fields, ``valid`` flag and ``counters``."""
    parsed = parse_reports(reports, [*profile.parts, *fields], layout)
    validated = with_columns_no_pushdown(parsed, valid=profile.valid)
    return validated.selectExpr("*", f"{profile.counter_names()} AS counters")
