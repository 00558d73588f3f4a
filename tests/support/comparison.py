"""Compare Spark and DuckDB results, ignoring row order."""

from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from daychain.sources.tables import TABLES, table_path

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DOUBLE": "double",
    "DATE": "date",
    "VARCHAR[]": "array<string>",
    "MAP(VARCHAR, VARCHAR)[]": "array<map<string,string>>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each standard table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of hashable tuples."""
    return Counter(tuple(map(_to_hashable, row)) for row in rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected rows, such as {str(sorted(unexpected, key=str)[:2])[:900]}\n"
            f"{len(missing)} missing rows, such as {str(sorted(missing, key=str)[:2])[:900]}"
        )


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the column names, types and rows that ``sql`` returns in DuckDB."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
        assert result_df.dtypes == list(zip(expected.columns, types)), (
            result_df.dtypes,
            types,
        )
        assert_same_rows(result_df.collect(), expected.fetchall())


def assert_one_per_group(
    result_df: DataFrame, candidates: Sequence[Sequence], key: slice
) -> None:
    """Assert that ``result_df`` has exactly one unmodified row from ``candidates`` per ``key`` value."""
    actual = result_df.collect()
    assert set(to_multiset(actual)) <= set(to_multiset(candidates))
    assert_same_rows(
        [row[key] for row in actual], {tuple(row[key]) for row in candidates}
    )


def _to_hashable(value):
    if isinstance(value, dict):
        return frozenset(value.items())
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return value
