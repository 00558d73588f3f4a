"""Tests that a stream rejects a file with a mismatched schema and resumes once it is fixed."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from daychain import schemas
from daychain.sources.footers import validate_schema_on_read
from tests.support.builders import make_arrow_table


def make_cells_table(*rows: tuple) -> pa.Table:
    return make_arrow_table(schemas.CELLS, rows)


def read_with_file_checks(spark, path):
    return validate_schema_on_read(
        spark.read.schema(schemas.CELLS).parquet(str(path)), str(path)
    )


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "in box"
    inbox_dir.mkdir()
    return inbox_dir


def test_filter_on_missing_column_does_not_bypass_validation(spark, inbox):
    pq.write_table(
        make_cells_table(("a", 1, "x")).drop_columns("val"), inbox / "short.parquet"
    )
    with pytest.raises(PythonException, match="short.parquet has no column val"):
        read_with_file_checks(spark, inbox).filter("val = 'x'").select("id").collect()


def test_rejects_type_mismatch_even_if_spark_could_widen_it(spark, inbox):
    int32_table = make_cells_table(("a", 1, "x")).set_column(
        1, "ts_ms", pa.array([1], pa.int32())
    )
    pq.write_table(int32_table, inbox / "narrow.parquet")
    with pytest.raises(
        PythonException, match="narrow.parquet stores ts_ms as int, not bigint"
    ):
        read_with_file_checks(spark, inbox).collect()


def test_accepts_nulls_extra_columns_and_empty_files_and_preserves_column_pruning(
    spark, inbox, capsys
):
    extra_column_table = make_cells_table(("a", 1, None), ("b", 2, None)).add_column(
        0, "note", pa.array(["x", "y"])
    )
    pq.write_table(extra_column_table, inbox / "wider.parquet", row_group_size=1)
    pq.write_table(make_cells_table(), inbox / "empty.parquet")
    assert sorted(read_with_file_checks(spark, inbox).collect()) == [
        ("a", 1, None),
        ("b", 2, None),
    ]
    read_with_file_checks(spark, inbox).select("id").explain("formatted")
    assert "val:string" not in capsys.readouterr().out


def test_filesystem_unsupported_by_arrow_is_read_with_warning(spark, tmp_path, caplog):
    pq.write_table(make_cells_table(("a", 1, "x")), tmp_path / "cells.parquet")
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.arrivals.link./inbox", tmp_path.as_uri())
    assert read_with_file_checks(session, "viewfs://arrivals/inbox").collect() == [
        ("a", 1, "x")
    ]
    assert "Arrow cannot open viewfs://arrivals/inbox" in caplog.text
