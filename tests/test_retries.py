"""Tests that task retries do not change output rows or counters."""

import pytest
from daychain.operators.duplicates import survivors
from daychain.operators.extraction import dedup_metadata, wide_reports
from daychain.operators.fingerprints import rank_reports_per_fingerprint
from daychain.sources.tables import load_table
from tests.support.builders import LOOKBACK
from tests.support.comparison import assert_same_rows
from tests.support.failures import fail_first_task_attempt


@pytest.fixture
def reports(spark, awkward_dir):
    return load_table(spark, awkward_dir, "raw_reports")


def test_random_survivor_selection_is_deterministic_across_retries(reports):
    retried_df = survivors(
        dedup_metadata(fail_first_task_attempt(reports.repartition(3)), LOOKBACK)
    )
    assert_same_rows(
        retried_df.collect(), survivors(dedup_metadata(reports, LOOKBACK)).collect()
    )


@pytest.mark.usefixtures("split_hot_keys")
def test_ranking_with_split_hot_keys_is_deterministic_across_retries(
    spark, awkward_dir
):
    days_df = load_table(spark, awkward_dir, "archive_days")
    assert_same_rows(
        rank_reports_per_fingerprint(fail_first_task_attempt(days_df)).collect(),
        rank_reports_per_fingerprint(days_df).collect(),
    )
