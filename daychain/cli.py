"""Command-line interface: one subcommand per batch job, with options derived from its signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daychain import schemas
from daychain.functions.dates import midnight_ms
from daychain.functions.payload import Layout
from daychain.plans import (
    all_days,
    dedup,
    exports,
    handover,
    lineage,
    reports,
    text_workflow,
    warehouse,
)
from daychain.session import build_session
from daychain.sources.parquet import Storage, read_parquet
from daychain.sources.store import PARTITION_COLUMN, is_store, read_store
from daychain.sources.tables import TABLES

JOBS = (
    exports.export_text,
    exports.export_sequence_files,
    exports.backfill,
    exports.partition_store,
    exports.append_uploads,
    exports.store_workflow,
    handover.table_to_text,
    handover.text_to_table,
    warehouse.export_wide,
    warehouse.consolidate_exports,
    warehouse.audit_export,
    warehouse.repair_export,
    warehouse.platform_report,
    warehouse.addon_report,
    warehouse.quarantine,
    warehouse.warehouse_workflow,
    dedup.remove_duplicates,
    dedup.export_dedup_metadata,
    dedup.dedup_workflow,
    lineage.export_lineage,
    lineage.find_heads,
    lineage.lineage_workflow,
    lineage.match_runs,
    all_days.export_day_hashes,
    all_days.bucket_days,
    all_days.deliver_days,
    all_days.find_orphans,
    all_days.purge_orphans,
    all_days.all_days_workflow,
    text_workflow.text_workflow,
    reports.explain_rejections,
    reports.export_sessions,
    reports.crash_report,
    reports.search_report,
)


def instant(text: str) -> int:
    """Parse an integer timestamp or an ISO date (midnight UTC) into epoch milliseconds."""
    return (
        int(text)
        if text.removeprefix("-").isdigit()
        else midnight_ms(date.fromisoformat(text))
    )


def storage(text: str) -> Storage:
    """Parse a JSON object containing any of the :class:`Storage` fields."""
    return Storage(**json.loads(text))


def declared_schema(text: str) -> StructType:
    """Look up a standard table's schema by name, or load a local Spark JSON schema file."""
    return TABLES.get(text) or StructType.fromJson(json.loads(Path(text).read_text()))


_OPTIONS = {
    "cells": {
        "help": "Parquet table of uploads (id, ts_ms, val), or a store laid out by day"
    },
    "reports": {"help": "Parquet table of reports: id, val"},
    "source": {"help": "folder or glob to read"},
    "source_format": {
        "choices": exports.SOURCE_FORMATS,
        "help": "kind of files to read",
    },
    "schema": {
        "type": declared_schema,
        "help": "name of a standard table, or a JSON schema file",
    },
    "defaults": {
        "type": json.loads,
        "help": 'values of missing columns, such as {"os": "UA"}',
    },
    "store": {
        "help": "folder for the uploads laid out by day; a finished one is reused"
    },
    "export": {"help": "folder for the text export; a finished one is reused"},
    "output": {"help": "name of the output"},
    "min_ms": {
        "type": instant,
        "help": "first upload time: a date or epoch milliseconds",
    },
    "max_ms": {"type": instant, "help": "end of the upload times, exclusive"},
    "start_date": {
        "type": date.fromisoformat,
        "help": "day from which the lookback counts back",
    },
    "old_start_date": {
        "type": date.fromisoformat,
        "help": "start date of the earlier run",
    },
    "as_of": {
        "type": date.fromisoformat,
        "help": "day against which future dates are judged",
    },
    "origin": {"type": date.fromisoformat, "help": "first day of any one slice"},
    "slice_days": {"type": int, "help": "length of a slice"},
    "max_slices": {"type": int, "help": "stop after this many slices"},
    "max_rec_per_group": {"type": int, "help": "most heads to keep per history"},
    "keys": {"nargs": "+", "help": "columns that make a group of duplicates"},
    "order": {
        "nargs": "+",
        "help": "SQL expressions; the row with the smallest values survives",
    },
    "select": {
        "type": resolve_name,
        "metavar": "MODULE:NAME",
        "help": "your own selection rule",
    },
    "codec": {"help": "compression of the text output, such as none, snappy or gzip"},
    "max_file_bytes": {"type": int, "help": "most uncompressed text in one file"},
    "buckets": {"type": int, "help": "number of buckets by checksum in the day table"},
    "delivery": {
        "type": int,
        "help": "number of the delivery; a finished one is skipped",
    },
    "where": {"help": "SQL condition for the rows to take"},
    "storage": {"type": storage, "help": 'Parquet settings, such as {"codec": "zstd"}'},
    "layout": {
        "type": Layout,
        "metavar": "NAMESPACE",
        "help": "prefix of the section names",
    },
    "by_position": {
        "action": "store_true",
        "help": "match stored columns by position, not name",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected job."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daychain").setLevel(logging.INFO)

    spark = build_session()
    if "spark" in inspect.signature(job).parameters:
        arguments["spark"] = spark
    if "cells" in arguments:
        time_range = arguments.get("min_ms"), arguments.get("max_ms")
        arguments["cells"] = _read_cells(spark, arguments["cells"], *time_range)
    if "reports" in arguments:
        arguments["reports"] = read_parquet(
            spark, arguments["reports"], schemas.REPORTS
        )
    job(**arguments)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job in :data:`JOBS`."""
    parser = argparse.ArgumentParser(
        prog="daychain", description="Clean and count health reports."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        name = job.__name__.replace("_", "-")
        _add_options(
            subparsers.add_parser(name, help=summary, description=summary), job
        )
    return parser


def _read_cells(spark: SparkSession, path: str, *time_range: int | None) -> DataFrame:
    if is_store(spark, path):
        return read_store(spark, path, *time_range).drop(PARTITION_COLUMN)
    return read_parquet(spark, path, schemas.CELLS)


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.set_defaults(job=job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name != "spark":
            subparser.add_argument(
                "--" + name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS[name],
            )
