"""Test the corpus pipeline end to end, using synthetic documents and a fake credential."""

import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from daychain.llm.storage import materialize
from daychain.sources.tables import table_path
from tests.llm.support import DOCUMENTS_SCHEMA, replace_random_words, random_words


@pytest.fixture(scope="module")
def stages(spark) -> dict[str, list]:
    """Return the input rows and each stage's output rows, keyed by stage name."""
    rng = random.Random(0)
    alphabets = {"aa": "abcdefgh", "bb": "mnopqrst"}
    rows = []
    for n in range(300):
        lang = rng.choice(list(alphabets))
        source = "web" if n % 6 else "books"
        rows.append(
            [n, " ".join(random_words(rng, 100, alphabets[lang])), lang, source]
        )
    rows += [
        [300, None, None, None],
        [301, "", "aa", "web"],
        [302, "12 34 !!", "aa", "web"],
        [303, rows[0][1], None, "web"],
        [
            304,
            " ".join(replace_random_words(rng, rows[1][1].split(), 1)),
            rows[1][2],
            "web",
        ],
        [305, "abc cafe bead password = made-up-for-a-test fade", None, None],
        [306, " ".join(random_words(rng, 9000, alphabets["aa"])), "aa", "books"],
        [None, "tops sport", "bb", "books"],
        rows[6],
    ]
    docs_df = spark.createDataFrame(
        [(*row, len(row[1] or "")) for row in rows], DOCUMENTS_SCHEMA
    )
    docs_df = docs_df.selectExpr(
        "*", "1 AS score", "2 AS secrets", "3 AS epoch", "4 AS original"
    )
    results = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""))
        results[name] = docs_df.collect()
    return results


def ids(rows: list) -> set:
    return {row.doc_id for row in rows}


def test_filters_drop_only_rejected_and_duplicate_documents(stages):
    assert ids(stages["input"]) - ids(stages["language_id"]) == {300, 301, 302}
    assert ids(stages["language_id"]) - ids(stages["near_dedup"]) == {303, 304}


def test_masks_only_secrets(stages):
    changed_rows = set(stages["secret_scan"]) - set(stages["near_dedup"])
    assert [row[:5] for row in changed_rows] == [
        (305, "abc cafe bead [SECRET] fade", "aa", None, 27)
    ]


def test_mixing_rebalances_sources_and_preserves_row_values(stages):
    before, after = (
        Counter(r.source for r in stages[s]) for s in ("secret_scan", "source_mixing")
    )
    assert after["web"] < before["web"] and after["books"] > before["books"]
    input_columns = [name for name in stages["input"][0].asDict() if name != "epoch"]
    assert list(stages["source_mixing"][0].asDict()) == [
        *input_columns,
        "epoch",
        "position",
    ]
    unmixed_rows = {
        tuple(row[name] for name in input_columns) for row in stages["secret_scan"]
    }
    assert {row[:-2] for row in stages["source_mixing"]} <= unmixed_rows
    assert {row[5:-2] for row in stages["source_mixing"]} == {(1, 2, 4)}


def test_every_mixed_row_is_packed(stages):
    first_chunk_counts = Counter(
        row.doc_id for row in stages["packing"] if row.piece == 0
    )
    assert first_chunk_counts == Counter(row.doc_id for row in stages["source_mixing"])


def test_sequences_preserve_mixing_order_without_duplicate_chunks(stages):
    rows = stages["packing"]
    # Exclude document 6 because it is duplicated in the input.
    unique_rows = [row for row in rows if row.doc_id != 6]
    assert max(row.epoch for row in rows) > 0
    assert len({(row.doc_id, row.epoch, row.piece) for row in unique_rows}) == len(
        unique_rows
    )
    assert len(
        {(row.sequence_id, row.doc_id, row.piece) for row in unique_rows}
    ) == len(unique_rows)
    positions = defaultdict(list)
    for row in rows:
        positions[row.sequence_id].append(row.position)
    min_positions = [min(positions[sequence_id]) for sequence_id in sorted(positions)]
    assert min_positions == sorted(min_positions)


def test_unlabelled_documents_pass_through_and_pack_without_mixing(spark):
    docs_df = spark.createDataFrame(
        [(n, "some words", None, "web", 10) for n in range(3)], DOCUMENTS_SCHEMA
    )
    assert (
        corpus_pipeline.keep_known_languages(spark, docs_df, "").collect()
        == docs_df.collect()
    )
    packed_df = corpus_pipeline.pack_sequences(
        spark, docs_df.selectExpr("*", "'x' AS position"), ""
    )
    assert [row.offset for row in sorted(packed_df.collect())] == [0, 3, 6]


def test_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
