"""Tests for finding heads and orphans in text input, using synthetic reports and malformed lines."""

import json
from pathlib import Path

import pytest

from daychain import schemas
from daychain.plans import all_days
from daychain.plans.text_workflow import text_workflow
from daychain.sources.text import read_typed_text
from tests.support.builders import AS_OF, active_day, desktop_report, make_df
from tests.support.comparison import assert_same_rows
from tests.support.failures import SimulatedCrash, fail_after


def make_export_line(
    report_id: str, client_id: int, num_days: int, ping: str = "2014-03-04"
) -> str:
    history = {
        f"2014-02-0{day_index + 1}": active_day(client_id, day_index)
        for day_index in range(num_days)
    }
    return f"{report_id}\t{json.dumps(desktop_report(history, ping))}"


LINES = [
    # A record with a missing ID ranks last in a tie.
    *(make_export_line("", 1, 2), make_export_line("named", 1, 2)),
    # A duplicated ID is exempt on the day both records share, but is orphaned on the second day.
    *(
        make_export_line("twice", 2, 1),
        make_export_line("twice", 2, 2),
        make_export_line("long", 2, 3),
    ),
    # The most complete report is the head, but a later ping outranks it on its first day.
    *(
        make_export_line("both", 3, 2, ping="2014-03-01"),
        make_export_line("late", 3, 1),
    ),
    *("", "torn", "cut\t{"),
]


@pytest.mark.parametrize("buckets", [None, 3])
def test_text_workflow_finds_heads_and_orphans_and_resumes_after_failure(
    spark, tmp_path, output, monkeypatch, buckets
):
    make_df(spark, schemas.LINES, zip(LINES)).write.text(
        str(tmp_path / "raw"), "snappy"
    )
    args = spark, f"{tmp_path}/raw/*.snappy", AS_OF, AS_OF, output
    fail_after(monkeypatch, all_days, "export_day_hashes")
    with pytest.raises(SimulatedCrash):
        text_workflow(*args, buckets=buckets)
    lineage_files = sorted(Path(f"{output}.meta").glob("part-*"))

    roles_df = text_workflow(*args, buckets=buckets).roles().drop("checksum")
    expected_heads = [("head", "named", 2), ("head", "long", 3), ("head", "both", 2)]
    expected_orphans = [
        ("orphan", None, 2),
        ("orphan", "twice", 2),
        ("orphan", "both", 2),
    ]
    assert_same_rows(roles_df.collect(), expected_heads + expected_orphans)
    assert sorted(Path(f"{output}.meta").glob("part-*")) == lineage_files
    assert read_typed_text(spark, f"{output}-heads").schema == schemas.LINEAGE
    assert spark.read.text(f"{output}-orphans").count() == 3
    for table in ("meta", "days"):
        counters_df = spark.read.parquet(f"{output}.{table}/_counters/totals")
        assert dict(counters_df.collect()) == {"v2": 7, "errors": 3}
