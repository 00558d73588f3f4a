"""Test that an incrementally loaded bucketed day table gives the same results as a full load."""

import re
from pathlib import Path

import pytest

from daychain import cli, schemas
from daychain.operators.fingerprints import best_reports
from daychain.operators.orphans import orphans_within_buckets
from daychain.plans import all_days
from daychain.session import settings
from daychain.sources import buckets
from daychain.sources.buckets import add_delivery, read_deliveries, write_bucketed
from tests.support import plain_days
from tests.support.builders import day_row, make_df
from tests.support.comparison import assert_same_rows
from tests.support.failures import SimulatedCrash, fail_after
from tests.support.settings import FORCE_SHUFFLE_CONFIG

LATER_DATE = "2014-03-02"


def write_delivery(spark, path: str, delivery_id: int, rows: list[dict]) -> None:
    add_delivery(
        make_df(spark, schemas.DAYS, rows), path, delivery_id, "checksum", buckets=3
    )


def read_stored_ids(spark, path: str) -> list[str]:
    return sorted(row.id for row in read_deliveries(spark, path).rows.collect())


def test_groups_reports_across_deliveries_without_shuffle(spark, output, capsys):
    # Each of the two deliveries has its own hot key, whose best report is in the other delivery.
    # For the remaining shared keys, the best report is in the second delivery.
    old = [day_row(f"kiosk{n}", "fading") for n in range(600)] + [
        day_row("a", "rising", LATER_DATE)
    ]
    new = [day_row(f"clone{n}", "rising") for n in range(600)] + [
        day_row("b", "fading", LATER_DATE)
    ]
    old += [day_row(f"old{n}", f"day{n}") for n in range(30)]
    new += [day_row(f"new{n}", f"day{n}", LATER_DATE) for n in range(10, 40)]
    for delivery_id, rows in [(7, new), (2, old), (9, [])]:
        write_delivery(spark, output, delivery_id, rows)

    table = read_deliveries(spark, output)
    assert spark.catalog.listTables() == []
    assert_same_rows(
        table.rows.collect(), make_df(spark, schemas.DAYS, old + new).collect()
    )
    assert table.bucketed.filter("checksum IN ('fading', 'rising')").isEmpty()
    with settings(spark, FORCE_SHUFFLE_CONFIG):
        best_reports(table.bucketed).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("Bucketed: true") == 1

    actual = sorted(row.id for row in orphans_within_buckets(*table).collect())
    assert actual == sorted(plain_days.orphan_ids(old + new)) and len(actual) == 1220


def test_delivery_is_atomic_and_idempotent(spark, output, monkeypatch):
    write_delivery(spark, output, 0, [day_row("a", "k")])
    fail_after(monkeypatch, buckets, "write_bucketed")
    with pytest.raises(SimulatedCrash):
        write_delivery(spark, output, 1, [day_row("b", "k")])
    assert read_stored_ids(spark, output) == ["a"]
    compacted_df = all_days.bucket_days(spark, output, output + "-compacted", buckets=3)
    assert [row.id for row in compacted_df.collect()] == ["a"]
    for _ in range(2):
        write_delivery(spark, output, 1, [day_row("b", "k")])
    assert read_stored_ids(spark, output) == ["a", "b"]


def test_append_skips_existing_files_and_read_reports_corrupt_file(spark, output):
    write_delivery(spark, output, 0, [day_row("a", "k")])
    (corrupt_file,) = Path(output).glob("delivery=0/spread=false/part-*")
    corrupt_file.write_text("made-up damage that would fail any reader")
    write_delivery(spark, output, 1, [day_row("b", "k")])
    with pytest.raises(ValueError, match=re.escape(corrupt_file.name)):
        read_deliveries(spark, output)


def test_rejects_delivery_with_incompatible_schema_or_layout(spark, output):
    days_df = make_df(spark, schemas.DAYS, [day_row("a", "k")])
    with pytest.raises(FileNotFoundError):
        read_deliveries(spark, output)
    add_delivery(days_df, output, 0, "checksum", 3)
    mismatches = (
        (days_df, "checksum", 4),
        (days_df, "id", 3),
        (days_df.drop("os"), "checksum", 3),
    )
    for df, bucket_key, num_buckets in mismatches:
        with pytest.raises(ValueError, match="has 3 buckets by checksum"):
            add_delivery(df, output, 1, bucket_key, num_buckets)
    write_bucketed(days_df, output + "-fixed", "checksum", 3)
    with pytest.raises(FileExistsError):
        add_delivery(days_df, output + "-fixed", 0, "checksum", 3)


def test_cli_delivers_only_rows_matching_filter(spark, tmp_path, output):
    source = str(tmp_path / "days")
    rows = [day_row("a", "k"), day_row("b", "k", LATER_DATE), day_row("left-out", "k")]
    make_df(spark, schemas.DAYS, rows).write.parquet(source)
    command = [
        "deliver-days",
        f"--source={source}",
        f"--output={output}",
        "--buckets=2",
    ]
    for delivery_id, report_id in enumerate("ab"):
        cli.main([*command, f"--delivery={delivery_id}", f"--where=id = '{report_id}'"])
    orphans_df = all_days.find_orphans(spark, output, output + "-orphans")
    assert [row.id for row in orphans_df.collect()] == ["a"]
