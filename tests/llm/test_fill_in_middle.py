"""Test fill-in-the-middle output and round trips on synthetic text against a slicing reference."""

import hashlib
import random
import re

import numpy as np
import pytest

from daychain.llm import queries
from daychain.llm.fill_in_middle import (
    CODE_POINTS,
    LINES,
    WORDS,
    InfillingConfig,
    Sentinels,
    fill_in_middle,
    restored_text,
)
from daychain.llm.skip_list import SkipList
from tests.llm.support import (
    assert_matches_document_sql,
    get_physical_plan,
    make_documents_df,
)

# One regex per split unit. Its matches cover the text without gaps or overlaps.
UNIT_PATTERNS = {
    CODE_POINTS: r"(?s).",
    WORDS: r"(?a)\s*\S+\s*|\s+",
    LINES: r"[^\n]*\n|[^\n]+",
}


def reference_infill(doc_id: int, text: str, unit: str) -> tuple:
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return "plain", len(units), None, None, text
    lower, upper = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:lower], units[lower:upper], units[upper:])
    )
    sizes = len(units), len(prefix), len(middle)
    if draws[3] % 100 < 20:
        return "spm", *sizes, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", *sizes, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("count", [0, 1, 7, 8, 9, 100, 30_000])
def test_skip_list_returns_exact_offset_for_every_rank(count):
    widths = np.random.default_rng(count).integers(1, 128, count, np.int8)
    skip_list = SkipList(widths, seed=count)
    offsets = skip_list.chars_before(np.arange(count + 1))
    assert offsets.tolist() == [0, *np.cumsum(widths, dtype=np.int64)]
    assert all(level.chars.sum() == offsets[-1] for level in skip_list.lanes)
    assert len(skip_list.lanes[-1].units) <= 8
    with pytest.raises(IndexError):
        skip_list.chars_before(np.array([count + 1]))


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_output_matches_reference_and_round_trips(spark, unit):
    rng = random.Random(0)
    fragments = [*"ab <>PSM\n\t\0é🦉", "é", "<S", "M>"]
    texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(1500)]
    texts += ["ö 🦉\n" * 300_000] * 3
    infilled_df = fill_in_middle(make_documents_df(spark, texts), InfillingConfig(unit))
    results = infilled_df.selectExpr(
        "* EXCEPT (doc_id, text)", restored_text()
    ).collect()
    assert results == [
        (*reference_infill(n, text, unit), text) for n, text in enumerate(texts)
    ]
    assert {row.form for row in results} == {"plain", "psm", "spm"}


def test_rates_and_sentinels_are_configurable(spark):
    sentinels = Sentinels("<|pre'|>", "<|suf\\|>", "<|mid{}|>")
    config = InfillingConfig(percent=100, spm_percent=100, seed=5, sentinels=sentinels)
    infilled_df = fill_in_middle(make_documents_df(spark, ["a<P>b"] * 50), config)
    results = infilled_df.selectExpr(
        "form", "output", restored_text(sentinels)
    ).collect()
    for form, output, restored in results:
        assert (form, restored) == ("spm", "a<P>b") and output.startswith(
            sentinels.suffix
        )


@pytest.mark.parametrize("marks", [("|a|",), ("<P>", "<P>"), ("",), ("<P>", ">S]")])
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="mistaken"):
        Sentinels(*marks)


def test_handles_edge_cases_and_column_name_collisions(spark, capsys):
    rows = [(1, None), (2, ""), (None, "some text"), *[(3, "repeated row")] * 2]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    docs_df = docs_df.selectExpr("*", "1 AS form", "2 AS output", "3 AS _work")
    infilled_df = fill_in_middle(docs_df, InfillingConfig(percent=100))
    results = infilled_df.select("form", "n_units", "_work", "output").collect()
    assert results[:2] == [("plain", 0, 3, "")] * 2 and results[3] == results[4]
    assert sorted(results[2].output) == sorted("<P><S><M>some text")
    assert "Exchange" not in get_physical_plan(infilled_df, capsys)
    assert fill_in_middle(docs_df.limit(0)).collect() == []


def test_sample_output_matches_reference_sql(spark, sample_dir):
    result_df = queries.infilled_documents(spark, sample_dir)
    assert_matches_document_sql(result_df, "infilled_documents", sample_dir)
