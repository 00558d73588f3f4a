"""Session, crash and search metrics, deduplicated across copies of a history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daychain.functions import history, payload, validity
from daychain.functions.dates import Lookback, is_valid_date
from daychain.functions.payload import DEFAULT_LAYOUT, Layout
from daychain.functions.quoting import alias_expressions
from daychain.operators.activity import select_head_metrics
from daychain.operators.extraction import anchored_reports
from daychain.operators.groups import best_per_group
from daychain.operators.orphans import BEST_FIRST
from daychain.operators.parsing import check_reports, with_columns_no_pushdown

_RELEASE = ("app_version", "channel", "os")


def sessions(
    reports: DataFrame, as_of: date, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per browser session on a valid date, from the top-ranked report for that day.

    ``copies`` is the number of reports that contain the day.
    """
    columns = {
        "thisping": "this_ping",
        "ndays_with_session_data": "size(active)",
        "total_time": payload.timing_columns()["total_time"],
        **payload.app_columns(_RELEASE),
    }
    valid_reports = check_reports(
        reports, validity.DAY, ["app", "this_ping"], layout
    ).filter("valid")
    active_days_expr = history.active_days(
        layout, "day_key", "checksum", "session_list"
    )
    days = (
        with_columns_no_pushdown(valid_reports, active=active_days_expr)
        .selectExpr("id", *alias_expressions(**columns), "active")
        .distinct()
        .selectExpr("id", *columns, "inline(active)")
        .filter(is_valid_date("day_key", as_of))
    )
    return (
        best_per_group(days, ["checksum"], BEST_FIRST, size_as="copies")
        .selectExpr("*", "date(day_key) AS session_date", "posexplode(session_list)")
        .selectExpr(
            "id", "session_date", "pos + 1 AS session_no", *_RELEASE, "col.*", "copies"
        )
    )


def weekly_crash_rates(
    reports: DataFrame, lookback: Lookback, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Compute crashes per usage hour for head reports by channel, OS and week (starting Monday)."""
    heads = select_head_metrics(
        anchored_reports(reports, lookback, layout, ["app"]),
        **payload.app_columns(["channel", "os"]),
        dated=history.dated_days(layout, lookback, "day_key", "crashes", "seconds"),
    )
    return (
        heads.selectExpr("checksum", "channel", "os", "inline(dated)")
        .groupBy(
            "checksum", F.expr("trunc(date(day_key), 'WEEK') AS week"), "channel", "os"
        )
        .agg(F.expr("sum(crashes) AS crashes"), F.expr("sum(seconds) AS seconds"))
        .groupBy("week", "channel", "os")
        .agg(
            F.expr("count(*) AS histories"),
            F.expr("count_if(crashes > 0) AS crashed_histories"),
            F.expr("sum(crashes) AS crashes"),
            F.expr("sum(seconds) AS seconds"),
        )
        .selectExpr("*", "try_divide(3600D * crashes, seconds) AS crashes_per_hour")
    )


def search_engine_shares(
    reports: DataFrame, lookback: Lookback, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Compute each engine's search count and share per month and country, from head reports.

    Search counts in the payload are keyed by ``<engine>.<UI source>`` or by the engine alone.
    """
    heads = select_head_metrics(
        anchored_reports(reports, lookback, layout, ["country"]),
        home="country",
        dated=history.dated_days(layout, lookback, "day_key", "searches"),
    )
    engine_expr = r"regexp_replace(origin, '[.][^.]*\\z', '') AS engine"
    return (
        heads.selectExpr("checksum", "home AS country", "inline(dated)")
        .selectExpr("*", "trunc(date(day_key), 'MONTH') AS month", "inline(searches)")
        .filter("count > 0")
        .groupBy("month", "country", F.expr(engine_expr))
        .agg(
            F.expr("sum(count) AS searches"),
            F.expr("count(DISTINCT checksum) AS histories"),
        )
        .selectExpr(
            "*", "searches / sum(searches) OVER (PARTITION BY month, country) AS share"
        )
    )
