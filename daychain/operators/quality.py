"""Data quality profiling of client payloads and their validity for each job."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daychain.functions import payload, validity
from daychain.functions.dates import Lookback, date_code, date_status
from daychain.functions.payload import DEFAULT_LAYOUT, Layout
from daychain.functions.quoting import alias_expressions
from daychain.functions.validity import PROFILES, WIDE, WIDE_REJECTION_REASON
from daychain.operators.parsing import with_columns_no_pushdown, parse_reports
from daychain.schemas import APP_COLUMNS


def add_validity_flags(
    reports: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Parse reports and add a ``<profile>_valid`` column for each extraction job."""
    fields = [field for profile in PROFILES for field in profile.parts]
    flag_exprs = {f"{profile.name}_valid": profile.valid for profile in PROFILES}
    return with_columns_no_pushdown(
        parse_reports(reports, fields, layout), **flag_exprs
    )


def report_validity(reports: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Return each report's payload version and its validity flag for each extraction job."""
    flag_columns = [f"{profile.name}_valid" for profile in PROFILES]
    flagged = add_validity_flags(reports, layout)
    return flagged.selectExpr(
        "id", "payload_version AS version", *flag_columns
    ).distinct()


def rejection_reasons(reports: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Add the warehouse rejection ``reason`` for each payload; null if it would be accepted."""
    parsed = parse_reports(reports, WIDE.parts, layout)
    return with_columns_no_pushdown(parsed, reason=WIDE_REJECTION_REASON).select(
        *reports.columns, "reason"
    )


def cleanup_rejections(
    reports: DataFrame, lookback: Lookback, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per report and cleanup job that excludes it, with ``reason`` and payload."""
    profile_reasons = validity.cleanup_rejection_reasons(lookback)
    parsed = parse_reports(
        reports,
        [field for profile in profile_reasons for field in profile.parts],
        layout,
    )
    reason_exprs = {profile.name: expr for profile, expr in profile_reasons.items()}
    return (
        with_columns_no_pushdown(parsed, **reason_exprs)
        .filter(f"coalesce({', '.join(reason_exprs)}) IS NOT NULL")
        .select("id", "val", *reason_exprs)
        .dropDuplicates(["id"])
        .unpivot(["id", "val"], list(reason_exprs), "profile", "reason")
        .filter("reason IS NOT NULL")
        .withColumn("valid", F.col("reason").isin(*validity.NOT_COMPARABLE_REASONS))
        .select("id", "profile", "valid", "reason", "val")
    )


def report_environment(
    reports: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract app, hardware and timings from v2/v3 reports; a bad number nulls only that field."""
    columns = {
        **payload.app_columns(APP_COLUMNS),
        **payload.system_columns(),
        **payload.timing_columns(),
    }
    return (
        parse_reports(reports, ["app", "hardware", "architecture", "timings"], layout)
        .filter("payload_version IN (2, 3)")
        .selectExpr("id", "payload_version AS version", *alias_expressions(**columns))
        .distinct()
    )


def date_census(
    reports: DataFrame, as_of: date, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each distinct ping date and day key with its validation status, code and count."""
    dates_expr = """concat(
        array(named_struct('field', 'lastPingDate', 'date_text', last_ping),
              named_struct('field', 'thisPingDate', 'date_text', this_ping)),
        transform(day_keys, key -> named_struct('field', 'day', 'date_text', key)))"""
    return (
        parse_reports(reports, ["last_ping", "this_ping", "days"], layout)
        .filter("payload_version IS NOT NULL")
        .selectExpr(
            "id", "last_ping", "this_ping", "coalesce(days.key, array()) AS day_keys"
        )
        .distinct()
        .selectExpr(f"inline({dates_expr})")
        .groupBy("field", "date_text")
        .count()
        .selectExpr(
            "field",
            "date_text",
            f"{date_status('date_text', as_of)} AS verdict",
            f"{date_code('date_text', as_of)} AS code",
            "count AS cnt",
        )
    )
