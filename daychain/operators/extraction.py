"""Parse ``(id, val)`` reports into the typed tables used for counting and cleanup.

Extraction requires no shuffle. Where there is a ``carry`` argument, it names extra input columns to
pass through, or ``counters`` for the counters that each report increments.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from daychain import schemas
from daychain.functions import history, payload, validity
from daychain.functions.dates import Lookback, date_code
from daychain.functions.payload import DEFAULT_LAYOUT, Layout
from daychain.functions.quoting import alias_expressions
from daychain.operators.parsing import check_reports, with_columns_no_pushdown
from daychain.schemas import APP_COLUMNS, PLATFORM_COLUMNS

# Default SQL value of each extracted column for invalid reports.
INVALID_ROW_DEFAULTS = {
    "version": "0",
    "last_code": "0",
    "this_code": "0",
    **dict.fromkeys(APP_COLUMNS, "'0'"),
    "addons": "array()",
    "cpus": "0",
    "memory_in_mb": "0",
    "arch": "'0'",
    "checksum": "''",
    "checksum_all": "''",
    "chosen_date": "''",
    "ndays": "0",
    "ndays_with_session_data": "0",
    "country": "'U/A'",
}


def wide_reports(
    reports: DataFrame,
    as_of: date,
    *,
    layout: Layout = DEFAULT_LAYOUT,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build one warehouse row per report: platform, add-ons, hardware, and payload as ``data``."""
    columns = {
        **_header_columns(as_of, PLATFORM_COLUMNS),
        "addons": payload.addon_list(),
        **payload.system_columns(),
    }
    payload_parts = ["app", "architecture", "addon_attributes"]
    checked = check_reports(reports, validity.WIDE, payload_parts, layout)
    return checked.selectExpr(
        "id", "valid", *_default_if_invalid(columns), "val AS data", *carry
    )


def dedup_metadata(
    reports: DataFrame,
    lookback: Lookback,
    *,
    layout: Layout = DEFAULT_LAYOUT,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Extract each report's ping dates and the hash of its anchor (first day in the window)."""
    columns = {
        **_header_columns(lookback.as_of, PLATFORM_COLUMNS),
        "checksum": "coalesce(checksum, '')",
        "chosen_date": "coalesce(get(window_days, 0), '')",
        "ndays": "size(days)",
    }
    anchored = _with_anchor(
        check_reports(reports, validity.DEDUP, ["app"], layout), lookback
    )
    return anchored.selectExpr(
        "id", "valid", *_default_if_invalid(columns), "val", *carry
    )


def lineage_metadata(
    reports: DataFrame,
    lookback: Lookback,
    *,
    layout: Layout = DEFAULT_LAYOUT,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Extract each report's anchor hash and history chain, dropping the payload."""
    columns = {
        **_header_columns(lookback.as_of, APP_COLUMNS),
        "checksum": f"left(chain, {history.ANCHOR_DIGITS})",
        "checksum_all": "chain",
        "chosen_date": f"coalesce(left(get(day_texts, 0), {history.DAY_KEY_LENGTH}), '')",
        "ndays": "size(days)",
        "ndays_with_session_data": "size(day_texts)",
        "country": "country",
    }
    checked = check_reports(reports, validity.LINEAGE, ["app", "country"], layout)
    with_day_texts = with_columns_no_pushdown(
        checked, day_texts=history.window_day_texts(lookback)
    )
    with_chain = with_columns_no_pushdown(
        with_day_texts, chain=history.history_chain("day_texts")
    )
    return with_chain.selectExpr("id", "valid", *_default_if_invalid(columns), *carry)


def day_metadata(
    reports: DataFrame, *, layout: Layout = DEFAULT_LAYOUT, carry: Sequence[str] = ()
) -> DataFrame:
    """Extract each report's array of day fingerprints, which is empty for invalid reports."""
    columns = {
        "version": "payload_version",
        "lastping": "last_ping",
        "thisping": "this_ping",
        **payload.app_columns(APP_COLUMNS),
        "checksums": "fingerprints.checksum",
        "ndays": "size(days)",
        "ndays_with_session_data": "size(fingerprints)",
        "country": "country",
        **payload.timing_columns(),
    }
    fingerprinted = with_columns_no_pushdown(
        check_reports(
            reports, validity.DAY, ["app", "last_ping", "this_ping", "country"], layout
        ),
        fingerprints=f"IF(valid, {history.active_days(layout, 'checksum')}, array())",
    )
    return fingerprinted.selectExpr(
        "id", "valid", *alias_expressions(**columns), *carry
    )


def day_rows(metadata: DataFrame) -> DataFrame:
    """Explode the output of :func:`day_metadata` into one row per report and active day."""
    overrides = {"checksum": "explode(checksums) AS checksum"}
    return metadata.selectExpr(
        *(overrides.get(name, name) for name in schemas.DAYS.names)
    )


def anchored_reports(
    reports: DataFrame,
    lookback: Lookback,
    layout: Layout = DEFAULT_LAYOUT,
    payload_parts: Sequence[str] = (),
) -> DataFrame:
    """Return the parsed reports that belong to a history: lineage-valid ones with an anchor.

    Adds the requested ``payload_parts``, ``checksum``, ``window_days``, and the number of window
    days as ``ndays_with_session_data``.
    """
    checked = check_reports(reports, validity.LINEAGE, payload_parts, layout)
    anchored = _with_anchor(checked, lookback).filter("checksum IS NOT NULL")
    return anchored.selectExpr("*", "size(window_days) AS ndays_with_session_data")


def distinct_active_days(
    reports: DataFrame, fields: Sequence[str], layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per day-valid report and active day, deduplicating repeated reports.

    The columns are ``id``, the report's number of ``active_days``, and the ``fields`` of
    :func:`daychain.functions.history.active_days`.
    """
    valid_reports = check_reports(reports, validity.DAY, layout=layout).filter("valid")
    with_active_days = with_columns_no_pushdown(
        valid_reports, active=history.active_days(layout, *fields)
    )
    deduplicated = with_active_days.select("id", "active").distinct()
    return deduplicated.selectExpr(
        "id", "size(active) AS active_days", "inline(active)"
    )


def _header_columns(as_of: date, app_columns: Sequence[str]) -> dict[str, str]:
    return {
        "version": "payload_version",
        "last_code": date_code("last_ping", as_of),
        "this_code": date_code("this_ping", as_of),
        **payload.app_columns(app_columns),
    }


def _with_anchor(checked: DataFrame, lookback: Lookback) -> DataFrame:
    windowed = checked.selectExpr(
        "*", f"{history.window_days(lookback)} AS window_days"
    )
    anchor = history.anchor_hash("get(window_days, 0)")
    return with_columns_no_pushdown(windowed, checksum=f"IF(valid, {anchor}, NULL)")


def _default_if_invalid(columns: Mapping[str, str]) -> list[str]:
    return [
        f"IF(valid, {expr}, {INVALID_ROW_DEFAULTS[name]}) AS {name}"
        for name, expr in columns.items()
    ]
