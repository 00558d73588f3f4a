"""Preprocess raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except packing preserve their input columns; mixing also adds each row's position in the training
stream. See each stage's operator in :mod:`daychain.llm` for how it handles null, empty, long and
duplicate rows.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from daychain.functions.quoting import identifier
from daychain.llm.language_id import identify_languages, train_language_model
from daychain.llm.mixing import mix_sources
from daychain.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from daychain.llm.packing import pack_documents, pack_stream
from daychain.llm.queries import PACKING_VOCABULARY
from daychain.llm.secret_scan import redact_secrets, scan_secrets
from daychain.llm.storage import materialize
from daychain.llm.tokenizing import tokenizer_file
from daychain.sources.tables import table_path

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by language identification and fill in missing ``lang`` values.

    The model is trained on the labels in ``docs``. Texts that are null or contain no letters are
    dropped. If there is no usable training data, log a warning and return all rows unchanged.
    """
    model = train_language_model(docs)
    if not model.languages:
        log.warning("no document has both a language and a letter, so none is rejected")
        return docs
    predictions = identify_languages(_stash_original_row(docs, "text", "lang"), model)
    return _restore_original_row(
        predictions.filter("NOT rejected"), lang="coalesce(lang, lang_pred)"
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate group, and all texts without words."""
    return drop_near_duplicates(docs, find_near_duplicates(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` for the affected rows."""
    redacted = redact_secrets(
        scan_secrets(_stash_original_row(docs, "text", "n_chars"))
    )
    n_chars = "IF(size(secrets) = 0, n_chars, length(text))"
    return _restore_original_row(redacted, text="text", n_chars=n_chars)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total size.

    Adds ``epoch`` to distinguish copies of a document and ``position`` to order the stream,
    overwriting any existing columns with those names.
    """
    mixed = mix_sources(
        _stash_original_row(docs.drop("epoch", "position"), "doc_id", "text", "source")
    )
    return mixed.select("original.*", "epoch", "position")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ``ids`` and its position in a 2048-token sequence.

    Mixed rows are packed in stream order, and no sequence contains two copies of a document.
    Unmixed rows are packed in random order.
    """
    is_mixed = {("epoch", "int"), ("position", "double")} <= set(docs.dtypes)
    return (pack_stream if is_mixed else pack_documents)(
        docs, tokenizer_file(PACKING_VOCABULARY)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("secret_scan", mask_secrets),
    ("source_mixing", balance_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory as Parquet."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _stash_original_row(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` and copy the full row to ``original`` so operators cannot alter it."""
    return docs.selectExpr(*input_cols, "struct(*) AS original")


def _restore_original_row(df: DataFrame, **overrides: str) -> DataFrame:
    """Expand the ``original`` struct, replacing the columns named in ``overrides``."""
    columns = []
    for name in df.schema["original"].dataType.names:
        value = overrides.get(name, f"original.{identifier(name)}")
        columns.append(f"{value} AS {identifier(name)}")
    return df.selectExpr(*columns)
