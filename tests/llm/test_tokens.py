"""Test token counting and packing against full-text tokenization, using synthetic texts."""

import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from daychain.llm import queries
from daychain.llm.packing import (
    assemble_sequences,
    best_two_fit,
    pack_pieces,
    tokenize_into_pieces,
)
from daychain.llm.token_counts import count_tokens, encode_in_chunks
from daychain.llm.tokenizing import WordEncoder, tokenizer_file
from tests.llm.support import random_words, read_sample_rows, make_documents_df
from tests.support.failures import fail_first_task_attempt

VOCABULARIES = [queries.COUNTING_VOCABULARY, queries.PACKING_VOCABULARY]
FRAGMENTS = [
    *(" ", " ", "  ", "\n", "\r\n", "\t", " ", "\u0085", "　", "\x1c", "\x00"),
    *(
        "the",
        "River",
        "é",
        "é",
        "̣",
        "İ",
        "Σ",
        "言葉",
        "😀",
        "12",
        "aaaaaaaaaaaaaaaaaaaa",
    ),
    *("'s", "'", "re", "!!", ".", ",", "<|endoftext|>", "<|startoftext|>", "<|", "|>"),
]
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def encode_token_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None)
@given(texts=st.lists(st.none() | edge_case_texts, min_size=1, max_size=5))
def test_word_encoder_with_small_cache_matches_full_text_encoding(name, texts):
    encoder = WordEncoder(tokenizer(name), memory_bytes=200)
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
        assert actual == [encode_token_ids(name, text) for text in texts]


def test_word_encoder_skips_splitting_when_it_would_change_tokens():
    prefix_space_tokenizer = Tokenizer.from_file(
        tokenizer_file(queries.COUNTING_VOCABULARY)
    )
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    ids, _ = WordEncoder(prefix_space_tokenizer).encode(pa.array(["one\ntwo three"]))
    assert ids.tolist() == prefix_space_tokenizer.encode("one\ntwo three").ids


@pytest.mark.parametrize("name", VOCABULARIES)
def test_chunked_encoding_matches_full_text_encoding(name):
    rng, num_splices = random.Random(0), 0
    for _ in range(150):
        text = "".join(
            rng.choice(FRAGMENTS) * rng.choice([1] * 30 + [40]) for _ in range(200)
        )
        chunks = list(
            encode_in_chunks(
                tokenizer(name), text, rng.randint(70, 150), rng.randint(1, 60)
            )
        )
        assert sum(chunks, []) == encode_token_ids(name, text)
        num_splices += len(chunks) - 1
    assert num_splices > 500


def test_count_tokens_handles_edge_cases_and_column_name_collisions(spark):
    name = queries.COUNTING_VOCABULARY
    long_text = " ".join(random_words(random.Random(0), 30_000))
    texts = [None, "", " ", "a<|endoftext|>", "same", "same", long_text, "x" * 100_000]
    docs = make_documents_df(spark, texts).selectExpr(
        "NULL AS doc_id", "text", "'old' AS N_TOKENS"
    )
    rows = count_tokens(docs, tokenizer_file(name)).collect()
    assert [row.n_tokens for row in rows] == [
        len(encode_token_ids(name, text)) for text in texts
    ]
    assert [row.n_splices > 0 for row in rows[-3:]] == [False, True, False]
    assert count_tokens(docs.limit(0), tokenizer_file(name)).collect() == []


def test_sample_token_counts_match_tokenizer(spark, sample_dir):
    expected = []
    for doc in read_sample_rows(sample_dir, "documents"):
        count = len(encode_token_ids(queries.COUNTING_VOCABULARY, doc["text"]))
        expected.append((doc["doc_id"], len(doc["text"].encode()), count, count > 1024))
    assert sorted(queries.document_token_counts(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_best_two_fit_replaces_shortest_piece_with_better_fitting_pair():
    # Greedy packing alone needs three bins: 5 + 4, 4 + 3 + 2, and 2.
    lengths = [5, 4, 4, 3, 2, 2]
    bins = [
        sorted(lengths[item] for item in items) for items in best_two_fit(lengths, 10)
    ]
    assert bins == [[2, 3, 5], [2, 4, 4]]


@given(st.lists(st.integers(1, 30), max_size=60))
def test_every_item_is_packed_once_and_no_bin_overflows(lengths):
    bins = list(best_two_fit(lengths, 30))
    assert sorted(sum(bins, [])) == list(range(len(lengths)))
    assert all(sum(lengths[item] for item in items) <= 30 for items in bins)


def test_best_two_fit_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError):
        list(best_two_fit([11], 10))


def test_packing_is_lossless_and_independent_of_partitioning(spark):
    name = queries.PACKING_VOCABULARY
    rng = random.Random(1)
    texts = [
        None,
        "",
        "a " * 63,
        "a " * 64,
        *(" ".join(random_words(rng, n)) for n in [*range(60), 3000]),
    ]
    docs = make_documents_df(spark, texts).selectExpr("*", "'x' AS piece")
    docs = docs.union(docs.filter("doc_id = 2")).union(
        docs.limit(1).selectExpr("NULL", "'b'", "''")
    )
    pieces_df = tokenize_into_pieces(docs, tokenizer_file(name), 64).selectExpr(
        "*", "1 AS offset", "2 AS row"
    )
    packed_df = pack_pieces(pieces_df, 64, pieces_per_shard=100)
    rows = packed_df.collect()
    assert set(rows) == set(
        pack_pieces(
            fail_first_task_attempt(pieces_df.repartition(3)), 64, 100
        ).collect()
    )

    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequence_rows
    }
    assert max(map(len, sequences.values())) == 64
    tokens_by_doc = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.piece):
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    expected = {
        doc_id: [*encode_token_ids(name, text), 0]
        for doc_id, text in [*enumerate(texts), (None, "b")]
    }
    assert tokens_by_doc == expected | {2: expected[2] * 2}
    assert (
        pack_pieces(tokenize_into_pieces(docs.limit(0), tokenizer_file(name))).collect()
        == []
    )


def test_sample_packing_is_contiguous_with_high_utilization(spark, sample_dir):
    expected = []
    for doc in read_sample_rows(sample_dir, "documents"):
        ids = np.array(
            [*encode_token_ids(queries.PACKING_VOCABULARY, doc["text"]), 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_tokens = ids[start : start + 2048]
            expected.append(
                (
                    doc["doc_id"],
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    rows = queries.packed_pieces(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)

    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 2048
    assert sum(sequence_lengths.values()) > 0.99 * 2048 * len(sequence_lengths)
