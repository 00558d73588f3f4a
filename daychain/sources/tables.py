"""The standard tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from daychain import schemas

TABLES = {
    "report_cells": schemas.CELLS,
    "export_lines": schemas.LINES,
    "raw_reports": schemas.REPORTS,
    "archive_wide": schemas.WIDE,
    "archive_lineage": schemas.LINEAGE,
    "archive_days": schemas.DAYS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
