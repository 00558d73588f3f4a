"""Tests for late uploads and file validation in the date-partitioned store. Corruption is simulated."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daychain import cli, schemas
from daychain.functions.dates import DAY_MS
from daychain.plans import all_days, exports
from daychain.sources import store as stores
from daychain.sources.buckets import write_bucketed
from daychain.sources.store import read_store, get_store_version
from daychain.sources.text import read_text
from tests.support.builders import day_row, make_df
from tests.support.comparison import assert_same_rows
from tests.support.failures import fail_first_task_attempt

OUT_OF_RANGE_MS = 2**63 - 2
INITIAL_CELLS = [
    ("a", 0, "x"),
    ("a", DAY_MS, "y"),
    ("b", 5 * DAY_MS, None),
    ("w", OUT_OF_RANGE_MS, "x"),
]
LATE_CELLS = [
    ("a", DAY_MS + 1, "late"),
    ("c", 9 * DAY_MS, ""),
    ("v", OUT_OF_RANGE_MS, "x"),
]


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def read_stored_cells(spark, store: str) -> list:
    return read_store(spark, store).drop("upload_date").collect()


def append(spark, store: str, cells: list) -> list:
    appended_df = exports.append_uploads(make_df(spark, schemas.CELLS, cells), store)
    return sorted(appended_df.select("id", "ts_ms").collect())


@pytest.fixture
def store(spark, tmp_path) -> str:
    store_dir = str(tmp_path / "store")
    exports.partition_store(make_df(spark, schemas.CELLS, INITIAL_CELLS), store_dir)
    return store_dir


@pytest.mark.parametrize("most_listed_days", [1, 10])
def test_append_deduplicates_overlapping_batches(
    spark, store, monkeypatch, most_listed_days
):
    monkeypatch.setattr(stores, "_MOST_LISTED_DAYS", most_listed_days)
    files_before = list_data_files(store)
    assert append(spark, store, INITIAL_CELLS[1:] + LATE_CELLS * 2) == [
        cell[:2] for cell in LATE_CELLS
    ]
    files_after = list_data_files(store)
    assert (
        append(spark, store, INITIAL_CELLS + LATE_CELLS)
        == append(spark, store, [])
        == []
    )
    assert files_before < files_after == list_data_files(store)
    assert_same_rows(read_stored_cells(spark, store), INITIAL_CELLS + LATE_CELLS)


def test_append_reads_only_affected_partitions_and_tolerates_task_failures(
    spark, store
):
    other_partition_files = [
        path
        for path in list_data_files(store)
        if path.parent.name != "upload_date=1970-01-02"
    ]
    for path in other_partition_files:
        path.write_text("made-up damage that would fail any reader")
    exports.append_uploads(
        fail_first_task_attempt(
            make_df(spark, schemas.CELLS, [INITIAL_CELLS[1], LATE_CELLS[0]])
        ),
        store,
    )
    actual = read_store(spark, store, DAY_MS, 2 * DAY_MS).drop("upload_date").collect()
    assert len(other_partition_files) == 3 and sorted(actual) == [
        INITIAL_CELLS[1],
        LATE_CELLS[0],
    ]


def test_append_completes_partially_written_batch(spark, store, tmp_path):
    append(spark, store, LATE_CELLS[:1])
    make_df(spark, schemas.CELLS, LATE_CELLS).write.parquet(str(tmp_path / "delivery"))
    cli.main(["append-uploads", f"--cells={tmp_path / 'delivery'}", f"--store={store}"])
    assert_same_rows(read_stored_cells(spark, store), INITIAL_CELLS + LATE_CELLS)


def test_empty_store_accepts_extreme_timestamps(spark, output):
    cells = [("a", ts_ms, "x") for ts_ms in (-(2**63), -(2**50), 0, 2**50)]
    exports.partition_store(make_df(spark, schemas.CELLS, []), output)
    assert read_stored_cells(spark, output) == []
    assert append(spark, output, cells) == [cell[:2] for cell in cells]
    assert append(spark, output, cells) == []
    versions = [
        get_store_version(spark, output, ts_ms, ts_ms + 1) for _, ts_ms, _ in cells
    ]
    assert all(version.startswith("1-") for version in versions)


def test_append_requires_completed_store(spark, output):
    with pytest.raises(FileNotFoundError, match="no finished store"):
        append(spark, output, LATE_CELLS)


def test_export_is_recomputed_only_when_its_partitions_change(spark, store, output):
    def run_export() -> list:
        exports.store_workflow(
            make_df(spark, schemas.CELLS, []), 0, 2 * DAY_MS, 100, store, output
        )
        return read_text(spark, output, schemas.REPORTS).collect()

    assert run_export() == [("a", "y")]
    files_before = list_data_files(output)
    append(spark, store, LATE_CELLS[1:])
    assert run_export() == [("a", "y")] and list_data_files(output) == files_before
    append(spark, store, LATE_CELLS[:1])
    assert run_export() == [("a", "late")]


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"id": ["z"], "ts_ms": [1]}, "stray has no column val"),
        (
            {"id": [7], "ts_ms": [1], "val": ["x"]},
            "stray stores id as bigint, not string",
        ),
    ],
)
def test_schema_mismatch_raises_only_when_its_partition_is_read(
    spark, store, columns, complaint
):
    pq.write_table(pa.table(columns), Path(store, "upload_date=1970-01-01", "stray"))
    with pytest.raises(ValueError, match=complaint):
        read_store(spark, store, 0, DAY_MS)
    assert read_store(spark, store, DAY_MS).count() == 3


def test_schema_mismatch_raises_in_bucketed_table(spark, output):
    write_bucketed(
        make_df(spark, schemas.DAYS, [day_row("a", "k")]), output, "checksum", buckets=2
    )
    pq.write_table(
        pa.table({"id": ["b"], "checksum": ["k"]}), Path(output, "spread=true", "stray")
    )
    with pytest.raises(ValueError, match="stray has no column valid"):
        all_days.find_orphans(spark, output, output + "-orphans")
