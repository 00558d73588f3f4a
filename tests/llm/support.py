"""Synthetic text generators and reference implementations for the LLM operator tests."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from daychain import llm
from daychain.sources.tables import table_path
from tests.support.comparison import assert_same_rows
from tests.support.graphs import reference_connected_components

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate ``count`` random words from ``alphabet``."""
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def replace_random_words(rng: random.Random, words: list[str], count: int) -> list[str]:
    """Return a copy of ``words`` with ``count`` entries replaced at random."""
    edited = list(words)
    for index, word in zip(
        rng.sample(range(len(words)), count), random_words(rng, count)
    ):
        edited[index] = word
    return edited


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def assert_matches_document_sql(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``df`` matches the named SQL query, run in DuckDB on the documents table."""
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(
            (Path(llm.__file__).parent / "sql" / f"{name}.sql").read_text()
        )
        assert_same_rows(df.select(expected.columns).collect(), expected.fetchall())


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def make_shingles(words: list[bytes], width: int) -> frozenset[tuple]:
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_similarity_components(sets: Mapping, min_percent: int = 80) -> dict:
    """Map each key to the smallest key in its component, linking by exact Jaccard similarity."""
    postings = defaultdict(list)
    for key, shingles in sets.items():
        for shingle in shingles:
            postings[shingle].append(key)
    pairs = {
        pair
        for keys in set(map(tuple, postings.values()))
        for pair in combinations(keys, 2)
    }
    roots = reference_connected_components(
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= min_percent * len(sets[a] | sets[b])
    )
    return {key: roots.get(key, key) for key in sets}


def get_physical_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
