"""Fill-in-the-middle (FIM) transformation for training left-to-right models on infilling.

Each text is split at two random positions and its middle is moved to the end, with a sentinel
before each segment (Bavarian et al., "Efficient training of language models to fill in the middle",
2022). Splits fall on unit boundaries: code points, words, lines, or matches of a custom pattern.
They are sampled as unit indices, which an indexable skip list converts to offsets for Spark to use.

All random values come from a hash of the seed and ``doc_id``, so task retries and reruns match.
"""

import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daychain.functions.quoting import literal
from daychain.llm.batches import (
    CHUNK_BYTES,
    sizes_to_offsets,
    chunk_slices,
    configure_text_processing,
    unique_column_name,
)
from daychain.llm.skip_list import SkipList

# A unit ends at the end of each pattern match, and at the end of the text.
CODE_POINTS = r"(?s)."
WORDS = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
LINES = r"\n"

PLAIN = "plain"
# Segment order for each FIM format.
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}

_SPLIT_COLUMNS = ("n_units", "prefix_chars", "middle_chars")


@dataclass(frozen=True)
class Sentinels:
    """Tokens that precede the three segments. They must not overlap each other or themselves."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        is_nested = any(token in other for token, other in permutations(tokens, 2))
        has_overlap = any(
            other.startswith(token[start:])
            for token, other in product(tokens, repeat=2)
            for start in range(1, len(token))
        )
        if is_nested or has_overlap:
            raise ValueError(
                f"text beside the sentinels {tokens} could be mistaken for one of them"
            )


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: ``percent`` of texts are transformed, and ``spm_percent`` of those use SPM."""

    unit: str = CODE_POINTS
    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    sentinels: Sentinels = Sentinels()

    def __post_init__(self) -> None:
        re.compile(self.unit)
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percent and spm_percent must lie between 0 and 100")


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add the training ``output``, its ``form`` and split metadata for each ``text``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``.
    ``n_units`` is the number of units in the text. ``prefix_chars`` and ``middle_chars`` are
    lengths in code points, and are null for plain texts.

    Null text is treated as empty. Texts that are empty or contain a sentinel stay plain. Texts are
    never truncated, and the middle is empty if both split points coincide. A null ``doc_id`` is
    hashed as an empty string, and duplicate rows get the same result. Existing columns are
    preserved unless they share a name with one of the five new ones. No shuffle is required, and
    empty input produces empty output.
    """
    configure_text_processing(docs.sparkSession)
    digest = (
        f"sha2(concat_ws(':', '{config.seed:d}', coalesce(string(doc_id), '')), 256)"
    )
    first_split_hash, second_split_hash, sample_hash, format_hash = (
        f"bigint(conv(substr({digest}, {1 + 8 * group}, 8), 16, 10))"
        for group in range(4)
    )
    sentinels = config.sentinels
    has_sentinel = " OR ".join(
        f"contains(text, {literal(token)})" for token in astuple(sentinels)
    )
    format_expr = f"""CASE WHEN coalesce(text, '') = '' OR {has_sentinel} THEN '{PLAIN}'
                    WHEN {sample_hash} % 100 >= {config.percent:d} THEN '{PLAIN}'
                    WHEN {format_hash} % 100 < {config.spm_percent:d} THEN 'spm'
                    ELSE 'psm' END"""

    split_col = unique_column_name(docs)
    segments = {
        "prefix": f"left(text, {split_col}.prefix_chars)",
        "middle": f"substr(text, {split_col}.prefix_chars + 1, {split_col}.middle_chars)",
        "suffix": f"substr(text, {split_col}.prefix_chars + {split_col}.middle_chars + 1)",
    }
    delimited = {
        name: f"{literal(getattr(sentinels, name))}, {expr}"
        for name, expr in segments.items()
    }
    outputs = {
        name: f"concat({', '.join(map(delimited.get, FIM_FORMATS[name]))})"
        for name in FIM_FORMATS
    }
    new_columns = {
        "n_units": f"{split_col}.n_units",
        "prefix_chars": f"IF(form = '{PLAIN}', NULL, {split_col}.prefix_chars)",
        "middle_chars": f"IF(form = '{PLAIN}', NULL, {split_col}.middle_chars)",
        "output": _case_by_format(outputs, plain="coalesce(text, '')"),
    }
    return (
        docs.withColumns(
            {
                split_col: _split_points_column(
                    config.unit, first_split_hash, second_split_hash
                ),
                "form": F.expr(format_expr),
            }
        )
        .withColumns({name: F.expr(expr) for name, expr in new_columns.items()})
        .drop(split_col)
    )


def restored_text(sentinels: Sentinels = Sentinels()) -> str:
    """Build an expression that reconstructs the original text from ``output`` and ``form``."""

    def build_restore_expr(order: tuple[str, ...]) -> str:
        tokens = [literal(getattr(sentinels, segment)) for segment in order]
        segments = [f"substring_index(output, {token}, -1)" for token in tokens]
        for index, next_token in enumerate(tokens[1:]):
            segments[index] = f"substring_index({segments[index]}, {next_token}, 1)"
        return "concat({prefix}, {middle}, {suffix})".format_map(
            dict(zip(order, segments))
        )

    return _case_by_format(
        {name: build_restore_expr(order) for name, order in FIM_FORMATS.items()},
        plain="output",
    )


def find_split_points(
    texts: pa.Array, random_values: np.ndarray, unit: str
) -> tuple[np.ndarray, ...]:
    """Return each text's unit count, and its prefix and middle lengths in code points.

    ``random_values`` has two rows, one per split point. One skip list indexes all texts' units.
    """
    unit_widths, unit_counts = _unit_widths(texts.fill_null(""), unit)
    start_ranks = sizes_to_offsets(unit_counts)[:-1]
    ranks = np.vstack(
        [start_ranks, start_ranks + np.sort(random_values % (unit_counts + 1), axis=0)]
    )
    offsets = SkipList(unit_widths).chars_before(ranks.ravel()).reshape(ranks.shape)
    return unit_counts, *np.diff(offsets, axis=0)


def _split_points_column(unit: str, *random_exprs: str) -> Column:
    def compute_splits(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, *random_columns in batches:
            random_values = np.vstack([column.to_numpy() for column in random_columns])
            for chunk in chunk_slices(texts, CHUNK_BYTES):
                splits = find_split_points(texts[chunk], random_values[:, chunk], unit)
                yield pa.StructArray.from_arrays(splits, _SPLIT_COLUMNS)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for filters on its result.
    split_udf = F.arrow_udf(
        compute_splits, ", ".join(f"{name} long" for name in _SPLIT_COLUMNS)
    ).asNondeterministic()
    return split_udf("text", *map(F.expr, random_exprs))


def _unit_widths(texts: pa.Array, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of unit widths in code points, and the unit count of each text."""
    if unit == CODE_POINTS:
        counts = pc.utf8_length(texts).to_numpy().astype(np.int64)
        return np.ones(counts.sum(), np.int8), counts
    widths = []
    for text in texts.to_pylist():
        ends = np.fromiter((match.end() for match in re.finditer(unit, text)), np.int64)
        lengths = np.diff(ends, prepend=0, append=len(text))
        widths.append(lengths[lengths > 0])
    return np.concatenate(widths), np.fromiter(map(len, widths), np.int64)


def _case_by_format(exprs_by_format: dict[str, str], plain: str) -> str:
    cases = " ".join(
        f"WHEN '{name}' THEN {expr}" for name, expr in exprs_by_format.items()
    )
    return f"CASE form {cases} ELSE {plain} END"
