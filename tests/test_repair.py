"""Tests for repairing a mixed-schema export into one table, using synthetic bad files and values."""

import json
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
import pytest

from daychain import cli
from daychain.schemas import schema_of
from daychain.sources import footers
from daychain.sources.parquet import read_parquet
from daychain.sources.repair import read_with_repair
from tests.support.comparison import assert_same_rows
from tests.test_file_checks import DECLARED_SCHEMA, VALID_COLUMNS, write_file

ADDONS = [{"name": "x"}]


def faults_by_file(rejected_df) -> list[tuple]:
    return [(unquote(Path(row.file).name), row.faults) for row in rejected_df.collect()]


@pytest.fixture
def export(tmp_path) -> Path:
    export_dir = tmp_path / "it's an export"
    wrapped_addons_type = pa.list_(
        pa.struct({"entry": VALID_COLUMNS["addons"].type.value_type})
    )
    legacy_columns = {
        "t::os": pa.array(["BSD", ""]),
        "t::addons": pa.array([[], [(ADDONS[0],)]], wrapped_addons_type),
    }
    write_file(export_dir / "whole")
    write_file(export_dir / "whole again")
    write_file(export_dir / "older", os=None, addons=None, **legacy_columns)
    write_file(export_dir / "no os", os=None, note=pa.array(["kept", None]))
    write_file(export_dir / "retyped", cpus=pa.array(["8", "many"]))
    (export_dir / "torn").write_bytes((export_dir / "whole").read_bytes()[:-20])
    return export_dir


def test_casts_values_only_when_lossless(spark, tmp_path):
    cases = {
        "text": (pa.array(["-7", "07"]), -7),
        "fraction": (pa.array([7.0, 7.5]), 7),
        "long": (pa.array([2**31 - 1, 2**31]), 2**31 - 1),
        "list": (pa.array([None, [1]]), None),
    }
    for name, (values, _) in cases.items():
        write_file(tmp_path / name, id=pa.array([name, name]), cpus=values)
    result_df = read_with_repair(spark, str(tmp_path), DECLARED_SCHEMA)
    actual = result_df.selectExpr(
        "row.id", "faults", "IF(faults = '', row.cpus, NULL)"
    ).collect()
    expected = [(name, "", value) for name, (_, value) in cases.items()]
    assert_same_rows(actual, expected + [(name, "type:cpus", None) for name in cases])


def test_defaults_fill_missing_columns_but_not_nulls(spark, tmp_path, output):
    export_dir = tmp_path / "export"
    schema_path = tmp_path / "declared.json"
    write_file(export_dir / "whole")
    write_file(export_dir / "bare", os=None, addons=None, cpus=None)
    schema_path.write_text(DECLARED_SCHEMA.json())
    defaults = json.dumps({"os": "it's unknown", "addons": ADDONS, "cpus": None})
    path_args = [
        f"--source={export_dir}",
        f"--schema={schema_path}",
        f"--output={output}",
    ]
    cli.main(["repair-export", *path_args, f"--defaults={defaults}"])
    filled_rows = [(report_id, "it's unknown", ADDONS, None) for report_id in "ab"]
    expected = [("a", None, [], 1), ("b", None, ADDONS, 2), *filled_rows]
    assert_same_rows(read_parquet(spark, output, DECLARED_SCHEMA).collect(), expected)
    assert spark.read.parquet(output + "-rejected").isEmpty()


@pytest.mark.parametrize(
    ("defaults", "complaint"),
    [({"cpus": "two"}, "is no int"), ({"gpus": 2}, "no column gpus")],
)
def test_rejects_defaults_that_do_not_match_schema(spark, export, defaults, complaint):
    with pytest.raises(ValueError, match=complaint):
        read_with_repair(spark, str(export), DECLARED_SCHEMA, defaults)


def test_rejected_rows_query_does_not_rescan_valid_files(spark, export, capsys):
    read_with_repair(spark, str(export), DECLARED_SCHEMA).filter("faults != ''").drop(
        "row"
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan parquet") == 2 and "Exchange" not in plan


def test_raises_when_nonconforming_files_exceed_limit(spark, export, monkeypatch):
    monkeypatch.setattr(footers, "MAX_ODD_FILES", 3)
    with pytest.raises(ValueError, match="over 3 files are odd"):
        read_with_repair(spark, str(export), DECLARED_SCHEMA)
