"""Queries that run each operator with its production settings on the standard tables.

The data directory contains ``documents``, ``pages`` and ``embeddings``, each as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from daychain.llm import neighbours
from daychain.llm.embedding_dedup import find_embedding_duplicates
from daychain.llm.fill_in_middle import fill_in_middle, restored_text
from daychain.llm.html_extraction import extract_main_text
from daychain.llm.language_id import identify_languages, train_language_model
from daychain.llm.mixing import mix_sources
from daychain.llm.near_dedup import find_near_duplicates
from daychain.llm.packing import pack_pieces, tokenize_into_pieces
from daychain.llm.quality_rules import evaluate_quality
from daychain.llm.secret_scan import BASE_RULES, RANDOM, scan_secrets
from daychain.llm.substring_dedup import remove_repeated_passages
from daychain.llm.token_counts import count_tokens
from daychain.llm.tokenizing import tokenizer_file
from daychain.sources.tables import table_path

COUNTING_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024

_IS_HELD_OUT = "crc32(string(doc_id)) % 4 = 2"


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    pages = extract_main_text(_table(spark, data_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized training mix with more balanced source weights."""
    return mix_sources(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    docs = _table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(f"NOT {_IS_HELD_OUT}"))
    return identify_languages(docs, model).selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "lang_pred", "score", "rejected"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a checksum of the pattern matches."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    count_exprs = (
        f"bigint(size(filter(secrets, s -> s.kind = '{rule.kind}'))) AS n_{rule.kind}"
        for rule in BASE_RULES
    )
    pattern_matches = f"filter(secrets, s -> s.kind != '{RANDOM}')"
    return scan_secrets(_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({serialize_spans(pattern_matches)}, 256) AS base_sha256",
        f"{serialize_spans('secrets')} AS spans",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and its checksum."""
    pieces = tokenize_into_pieces(
        _table(spark, data_dir, "documents"), tokenizer_file(PACKING_VOCABULARY)
    )
    return pack_pieces(pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    docs = count_tokens(
        _table(spark, data_dir, "documents"), tokenizer_file(COUNTING_VOCABULARY)
    )
    return docs.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of every 20th vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0"), 20
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to a group of near duplicates with the same label."""
    return find_embedding_duplicates(
        _table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of near duplicates using four-word shingles."""
    return find_near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4)


def documents_without_duplicate_passages(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence."""
    docs = remove_repeated_passages(_table(spark, data_dir, "documents"))
    return docs.selectExpr(
        "doc_id",
        "n_removed_words > 0 AS has_repeats",
        "n_removed_words",
        "removed",
        "text",
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with output and round-trip checksums."""
    return fill_in_middle(_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_units AS n",
        "form",
        "prefix_chars",
        "middle_chars",
        "sha2(output, 256) AS output_sha256",
        f"sha2({restored_text()}, 256) AS restored_sha256",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality result relative to its language and source."""
    return evaluate_quality(_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
        "reason",
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
