"""Test near-duplicate detection on synthetic and sample text against an all-pairs reference."""

import random

import numpy as np
import pytest

from daychain.llm import queries, set_linking
from daychain.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from daychain.llm.set_linking import link_sets, rank_candidates
from daychain.session import settings
from tests.llm.support import (
    replace_random_words,
    random_words,
    read_sample_rows,
    make_shingles,
    find_similarity_components,
    make_documents_df,
    split_words,
)
from tests.support.failures import fail_first_task_attempt
from tests.support.graphs import reference_connected_components


def expected_groups(texts: dict[int, str | None], width: int) -> list[tuple]:
    sets = {key: make_shingles(split_words(text), width) for key, text in texts.items()}
    roots = find_similarity_components(sets)
    return sorted(
        (key, len(sets[key]), root, key == root) for key, root in roots.items()
    )


def make_near_duplicate_texts() -> list[str]:
    """Generate variants around the threshold, an edit chain, templated texts and exact copies."""
    rng = random.Random(0)
    original = random_words(rng, 150)
    template = random_words(rng, 100)
    chain = [random_words(rng, 120)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        *chain,
        *(replace_random_words(rng, original, rng.randint(1, 4)) for _ in range(200)),
    ]
    texts += [template + random_words(rng, rng.randint(9, 40)) for _ in range(200)] + [
        chain[0]
    ] * 100
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.usefixtures("split_hot_keys")
def test_finds_all_duplicates_with_hot_buckets_small_batches_and_task_retries(spark):
    texts = make_near_duplicate_texts()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        actual = find_near_duplicates(
            fail_first_task_attempt(make_documents_df(spark, texts))
        ).collect()
    assert sorted(actual) == expected_groups(dict(enumerate(texts)), 5)


def test_clusters_hot_bucket_members_exactly_without_candidate_pairs(spark):
    texts = enumerate(make_near_duplicate_texts())
    sets = {n: set(map(hash, make_shingles(split_words(text), 5))) for n, text in texts}
    shingles_df = spark.createDataFrame(
        [(n, list(s)) for n, s in sets.items()], ["id", "shingles"]
    )
    self_edges_df = shingles_df.selectExpr(
        "id AS node", "id AS target", "1 AS weight", "true AS crowded"
    )
    roots = dict(link_sets(rank_candidates(self_edges_df), shingles_df, 80).collect())
    assert {key: roots.get(key, key) for key in sets} == find_similarity_components(
        sets
    )


def test_clusters_templated_documents_exactly_with_few_comparisons(spark, monkeypatch):
    rng = random.Random(2)
    template = random_words(rng, 150)
    values = random_words(rng, 200)
    choices = np.random.default_rng(2).integers(0, 20, (4000, 10))
    texts = []
    for value_indices in choices:
        template[7::15] = [
            values[20 * field + index] for field, index in enumerate(value_indices)
        ]
        texts.append(" ".join(template))
    # Each differing field changes 4 of the 147 shingles, so at least 6 of the 10 fields must match.
    match_counts = sum((field[:, None] == field).astype(np.int8) for field in choices.T)
    roots = reference_connected_components(np.argwhere(match_counts >= 6).tolist())

    pair_counts = []
    verify_pairs = set_linking._confirmed

    def count_and_verify_pairs(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return verify_pairs(pairs_df, *args)

    monkeypatch.setattr(set_linking, "_confirmed", count_and_verify_pairs)
    groups_df = find_near_duplicates(make_documents_df(spark, texts), shingle_words=4)
    assert dict(groups_df.select("doc_id", "component_id").collect()) == roots
    assert len(set(roots.values())) < len(texts)
    assert sum(pair_counts) < 0.02 * len(texts) ** 2 / 2, pair_counts


def test_handles_edge_cases_and_column_name_collisions(spark):
    rng = random.Random(1)
    long_doc = random_words(rng, 60_000)
    short_doc = random_words(rng, 9)
    texts = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "É",
        "é",
        "a b",
        "a b",
        "a",
        "a\0",
    ]
    # A Jaccard similarity of 4/5 is exactly at the threshold; 3/4 is below it.
    texts += map(
        " ".join,
        [
            short_doc,
            short_doc[:8],
            short_doc[:7],
            long_doc,
            replace_random_words(rng, long_doc, 900),
        ],
    )
    texts += [" ".join(long_doc[:40_000] + random_words(rng, 20_000))]
    docs_df = make_documents_df(spark, texts)
    docs_df = docs_df.union(docs_df.filter("doc_id = 4")).union(
        docs_df.limit(1).selectExpr("NULL", "'a'")
    )
    docs_df = docs_df.selectExpr("*", "0 AS id", "false AS kept", "1 AS _work")
    groups_df = find_near_duplicates(docs_df)
    expected = expected_groups(dict(enumerate(texts)), 5)
    assert sorted(groups_df.collect()) == sorted([*expected, expected[4]])
    dropped_df = docs_df.exceptAll(drop_near_duplicates(docs_df, groups_df))
    assert sorted(row.doc_id for row in dropped_df.collect()) == [5, 13, 16]


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_document_groups_match_reference(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows(sample_dir, "documents")
    }
    assert sorted(
        queries.document_groups(spark, sample_dir).collect()
    ) == expected_groups(texts, 4)
