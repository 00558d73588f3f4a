"""Jobs that build analytics outputs from a table of reports."""

from datetime import date

from pyspark.sql import DataFrame

from daychain.functions.dates import Lookback
from daychain.functions.payload import DEFAULT_LAYOUT, Layout
from daychain.operators import usage
from daychain.operators.quality import cleanup_rejections
from daychain.sources.parquet import DEFAULT_WRITE_OPTIONS, Storage, write_parquet
from daychain.sources.scratch import materialize
from daychain.sources.text import write_typed_text


def explain_rejections(
    reports: DataFrame,
    start_date: date,
    as_of: date,
    output: str,
    *,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write each cleanup job's rejected reports, with reasons, to ``<output>/profile=<job>``."""
    rejected = cleanup_rejections(reports, Lookback(start_date, as_of), layout)
    rejected.write.partitionBy("profile").parquet(output)
    written = reports.sparkSession.read.schema(rejected.schema).parquet(output)
    return written.select(rejected.columns)


def export_sessions(
    reports: DataFrame,
    as_of: date,
    output: str,
    *,
    storage: Storage = DEFAULT_WRITE_OPTIONS,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write a Parquet table with one row per browser session, counting duplicate days once."""
    return write_parquet(usage.sessions(reports, as_of, layout), output, storage)


def crash_report(
    reports: DataFrame,
    start_date: date,
    as_of: date,
    output: str,
    *,
    codec: str = "snappy",
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write the weekly crash rates of the cleaned histories as text, and return them."""
    rates = materialize(
        usage.weekly_crash_rates(reports, Lookback(start_date, as_of), layout)
    )
    write_typed_text(rates, output, codec=codec)
    return rates


def search_report(
    reports: DataFrame,
    start_date: date,
    as_of: date,
    output: str,
    *,
    codec: str = "snappy",
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write the monthly search engine shares of the cleaned histories as text, and return them."""
    shares = materialize(
        usage.search_engine_shares(reports, Lookback(start_date, as_of), layout)
    )
    write_typed_text(shares, output, codec=codec)
    return shares
