"""End-to-end tests for the batch jobs, from input files to output files."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from daychain import cli, schemas
from daychain.functions.dates import midnight_ms
from daychain.operators.duplicates import NEWEST_FIRST, day_coverage_selection
from daychain.operators.snapshots import newest_cells
from daychain.plans import all_days, dedup, exports, lineage
from daychain.sources.files import HadoopFiles
from daychain.sources.tables import load_table, table_path
from daychain.sources.text import read_text, read_typed_text, write_text
from tests.support.builders import AS_OF, active_day, desktop_report, make_df
from tests.support.comparison import assert_same_rows
from tests.support.failures import SimulatedCrash, fail_after, fail_before

ALL_TIME = (0, midnight_ms(AS_OF))


def parts(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in sorted(Path(directory).glob("part-*"))
    }


def read_last_fields(spark, directory: str) -> list[int]:
    """Return the last field of each line as an integer, in file and line order."""
    lines_per_file = [spark.read.text(str(path)).collect() for path in parts(directory)]
    assert len(lines_per_file) > 1
    return [
        int(line.rpartition("\t")[2]) for lines in lines_per_file for (line,) in lines
    ]


@pytest.fixture
def cells(spark, awkward_dir):
    return load_table(spark, awkward_dir, "report_cells")


@pytest.fixture
def reports(spark, awkward_dir):
    return load_table(spark, awkward_dir, "raw_reports")


def test_export_selects_latest_cell_in_half_open_range(spark, output):
    rows = [
        ("a", 100, "w"),
        ("a", 150, None),
        ("a", 200, "y"),
        ("b", 100, "x"),
        ("c", 200, "z"),
    ]
    exported_df = exports.export_text(
        make_df(spark, schemas.CELLS, rows), 100, 200, output
    )
    assert_same_rows(exported_df.collect(), [("a", None), ("b", "x")])
    assert {path.suffix for path in parts(output)} == {".snappy"}


def test_interrupted_backfill_resumes_without_data_loss_or_duplicates(
    spark, cells, output, monkeypatch
):
    origin = date(2014, 1, 1)
    all_slices = exports.backfill(cells, origin, 14, output + "-whole")
    [first_slice] = exports.backfill(cells, origin, 14, output, max_slices=1)
    first_slice_dir = f"{output}/000000/first_day={first_slice}"
    first_slice_mtimes = parts(first_slice_dir)

    fail_before(monkeypatch, HadoopFiles, "write_text")
    with pytest.raises(SimulatedCrash):
        exports.backfill(cells, origin, 14, output, max_slices=1)
    slice_starts_df = (
        exports.read_backfill(spark, output)
        .selectExpr("unix_date(slice_start)")
        .distinct()
    )
    assert slice_starts_df.collect() == [(first_slice,)]

    assert exports.backfill(cells, origin, 14, output) == all_slices[1:]
    assert exports.backfill(cells, origin, 14, output) == []
    assert parts(first_slice_dir) == first_slice_mtimes != {}
    resumed_df, expected_df = (
        exports.read_backfill(spark, output + suffix) for suffix in ("", "-whole")
    )
    assert_same_rows(resumed_df.collect(), expected_df.collect())
    with pytest.raises(FileExistsError):
        exports.backfill(cells, origin, 7, output)


def test_backfill_assigns_extreme_timestamps_to_separate_slices(spark, output):
    base_ms = midnight_ms(date(2014, 1, 20))
    timestamps = [base_ms, base_ms * 1000, -1, 2**63 - 1, -(2**63)]
    cells_df = make_df(
        spark, schemas.CELLS, [("a", ts_ms, "x") for ts_ms in timestamps]
    )
    first_days = [
        (day := ts_ms // 86_400_000) - (day - 16_071) % 14 for ts_ms in timestamps
    ]
    assert exports.backfill(cells_df, date(2014, 1, 1), 14, output) == sorted(
        first_days
    )
    backfilled_df = exports.read_backfill(spark, output).selectExpr(
        "ts_ms", "unix_date(slice_start)"
    )
    assert_same_rows(
        backfilled_df.collect(), zip(timestamps, [*first_days[:3], None, None])
    )


def test_heads_and_orphans_are_written_with_configured_codec(spark, sample_dir, output):
    for job, table in (
        (lineage.find_heads, "lineage"),
        (all_days.find_orphans, "days"),
    ):
        source, output_dir = table_path(sample_dir, f"archive_{table}"), output + table
        result_df = job(spark, source, output_dir, codec="snappy").drop("head_rank")
        assert {path.suffix for path in parts(output_dir)} == {".snappy"}
        written_df = read_text(spark, output_dir, result_df.schema)
        assert_same_rows(written_df.collect(), result_df.replace("", None).collect())


def test_selection_rule_can_keep_multiple_reports_per_group(spark, tmp_path, output):
    days_by_id = {
        "most": "2345",
        "part": "23",
        "b": "26",
        "a": "26",
        None: "26",
        "other": "7",
    }
    rows = []
    for report_id, day_digits in [*days_by_id.items()] * 2:
        days = {f"2014-02-0{digit}": active_day(1) for digit in "1" + day_digits}
        rows.append((report_id, json.dumps(desktop_report(days))))
    source = str(tmp_path / "raw")
    write_text(
        make_df(spark, schemas.REPORTS, [*rows, ("torn", "{")]).repartition(3), source
    )

    def get_retained_ids(source: str, suffix: str, **options) -> list[str]:
        result = dedup.remove_duplicates(
            spark, source, AS_OF, AS_OF, output + suffix, **options
        )
        return sorted(row.id for row in result.rows.collect())

    assert get_retained_ids(
        source, "", select=day_coverage_selection(), codec="gzip"
    ) == ["a", "most", "other"]
    assert [
        row.cnt for row in read_typed_text(spark, output + "-counts").collect()
    ] == [12]
    assert {
        path.suffix for suffix in ("", "-counts") for path in parts(output + suffix)
    } == {".gz"}
    assert get_retained_ids(output, "2", select=day_coverage_selection()) == [
        "a",
        "most",
        "other",
    ]
    filtered_ids = get_retained_ids(
        source,
        "3",
        select=lambda group: (row for row in group if "02-07" in row["val"]),
    )
    assert filtered_ids == ["other", "other"]


def test_skewed_group_is_split_across_tasks_and_preserves_day_coverage(
    spark, tmp_path, output
):
    def make_row(
        report_id: str | None, *starts: int, ping: str = "2014-03-04"
    ) -> tuple:
        days = {
            f"2014-02-0{n}": active_day(start)
            for n, start in enumerate((1, *starts), 1)
        }
        return report_id, json.dumps(desktop_report(days, ping))

    expected = [make_row(f"r{n}", n) for n in range(600)]
    expected += [
        make_row("long", 700, 700),
        make_row("small", 1, ping="2014-03-03"),
        make_row(None, 900),
    ]
    expected += [
        make_row("tie", 800, 800),
        make_row("tie", 800, 801),
        make_row("tie", 801, 800),
    ]
    redundant_rows = [
        make_row("a", 700),
        make_row("s", 5),
        make_row(None, 6),
        make_row("tie", 801, 801),
        *expected[:50],
    ]
    source = str(tmp_path / "raw")
    write_text(
        make_df(spark, schemas.REPORTS, redundant_rows + expected).repartition(3),
        source,
    )
    coverage_selection = day_coverage_selection()

    def select_with_size_limit(reports):
        reports = list(reports)
        if len(reports) > 500:
            raise ValueError(f"{len(reports)} lines met in one task")
        return coverage_selection.rule(iter(reports))

    limited_selection = replace(coverage_selection, rule=select_with_size_limit)
    result = dedup.remove_duplicates(
        spark, source, AS_OF, AS_OF, output, select=limited_selection
    )
    actual = [(row.id or "", row.val) for row in result.rows.collect()]
    assert sorted(actual) == sorted(
        (report_id or "", payload) for report_id, payload in expected
    )


def test_dedup_workflow_reuses_export_when_rules_change(spark, tmp_path, output):
    rows = [
        (f"r{n}", n, json.dumps(desktop_report(ping=f"2014-03-0{n}")))
        for n in (1, 3, 2)
    ]
    args = (
        make_df(spark, schemas.CELLS, rows),
        *ALL_TIME,
        AS_OF,
        AS_OF,
        f"{tmp_path}/raw",
    )
    assert dedup.dedup_workflow(*args, output).survivors.count() == 3
    export_mtimes = parts(f"{tmp_path}/raw")

    result = dedup.dedup_workflow(
        *args, output + "2", keys=["checksum"], order=NEWEST_FIRST
    )
    assert [row.id for row in result.survivors.collect()] == ["r3"]
    assert [row.cnt for row in result.group_sizes.collect()] == [3]
    assert parts(f"{tmp_path}/raw") == export_mtimes


def run_dedup(cells, output):
    return dedup.dedup_workflow(
        cells, *ALL_TIME, AS_OF, AS_OF, output + "-raw", output
    ).survivors


def run_lineage(cells, output):
    return lineage.lineage_workflow(cells, *ALL_TIME, AS_OF, AS_OF, output)


def run_all_days(cells, output):
    return all_days.all_days_workflow(cells, *ALL_TIME, output)


@pytest.mark.parametrize(
    "run, second_stage, first_output, last_output",
    [
        (run_dedup, (dedup, "remove_duplicates"), "-raw", ""),
        (run_lineage, (lineage, "export_lineage"), ".seq", "-heads"),
        (run_all_days, (all_days, "export_day_hashes"), ".seq", "-orphans"),
    ],
)
def test_workflow_resumes_from_incomplete_stage(
    spark, cells, output, monkeypatch, run, second_stage, first_output, last_output
):
    expected = run(cells, output + "-whole").collect()

    fail_after(monkeypatch, *second_stage)
    with pytest.raises(SimulatedCrash):
        run(cells, output)
    export_mtimes = parts(output + first_output)

    assert_same_rows(run(cells, output).collect(), expected)
    assert spark.read.text(output + last_output).count() == len(expected) > 0
    result_mtimes = parts(output + last_output)

    assert_same_rows(run(cells, output).collect(), expected)
    assert (parts(output + first_output), parts(output + last_output)) == (
        export_mtimes,
        result_mtimes,
    )


def test_purge_orphans_accounts_for_all_ids_and_is_idempotent(spark, reports, output):
    retained_df = all_days.purge_orphans(reports, output)
    removed_df = spark.read.parquet(output + "-removed")
    all_ids = set(reports.select("id").collect())
    assert_same_rows(retained_df.select("id").union(removed_df).collect(), all_ids)
    assert removed_df.count() > 0
    assert (
        all_days.purge_orphans(retained_df, output + "2").count() == retained_df.count()
    )


def test_cli_runs_lineage_workflow(spark, tmp_path, output):
    days = [
        {"2014-03-01": active_day(1), "2014-03-02": active_day(n % 2)} for n in range(3)
    ]
    rows = [(f"r{n}", n, json.dumps(desktop_report(days[n]))) for n in range(3)]
    make_df(spark, schemas.CELLS, rows).write.parquet(str(tmp_path / "cells"))
    options = "--min-ms 0 --max-ms 2014-03-06 --start-date 2014-03-06 --as-of 2014-03-06".split()
    path_args = ["--cells", str(tmp_path / "cells"), "--output", output]
    cli.main(["lineage-workflow", *path_args, *options, "--max-rec-per-group", "5"])
    heads_df = read_typed_text(spark, output + "-heads")
    assert heads_df.schema == schemas.LINEAGE
    assert sorted(row.id for row in heads_df.collect()) == ["r0", "r1"]
