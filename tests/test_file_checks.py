"""Test per-file schema validation using Parquet footers. The corrupt files are synthetic."""

from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daychain import schemas
from daychain.schemas import BIGINT, INT, STRING, schema_of
from daychain.sources import footers
from daychain.sources.parquet import audit_files, read_parquet

DECLARED_SCHEMA = schema_of(
    id=STRING, os=STRING, addons=schemas.WIDE["addons"].dataType, cpus=INT
)
VALID_COLUMNS = {
    "id": pa.array(["a", "b"]),
    "os": pa.array([None, None], pa.string()),
    "addons": pa.array(
        [[], [{"name": "x"}]], pa.list_(pa.map_(pa.string(), pa.string()))
    ),
    "cpus": pa.array([1, 2], pa.int32()),
}


def write_file(path: Path, **overrides: pa.Array | None) -> None:
    path.parent.mkdir(exist_ok=True)
    columns = {
        name: values
        for name, values in (VALID_COLUMNS | overrides).items()
        if values is not None
    }
    pq.write_table(pa.table(columns), path)


@pytest.fixture
def export(tmp_path) -> Path:
    export_dir = tmp_path / "an export"
    write_file(export_dir / "whole", extra=pa.array([1, 2], pa.uint64()))
    write_file(export_dir / "older", os=None, **{"t::os": pa.array(["BSD", "BSD"])})
    write_file(export_dir / "no os", os=None)
    write_file(export_dir / "retyped", addons=None, cpus=pa.array(["1", "2"]))
    return export_dir


@pytest.mark.parametrize("fetched_by", ["arrow", "spark"])
def test_audit_reports_status_per_file(spark, export, monkeypatch, fetched_by):
    if fetched_by == "spark":
        monkeypatch.setattr(footers, "_arrow_can_open", lambda uri: False)
    (export / "torn").write_bytes((export / "whole").read_bytes()[:-20])
    (export / "tiny").write_bytes(b"PA")
    (export / "_SUCCESS").write_bytes(b"not data")
    audit = audit_files(spark, str(export), DECLARED_SCHEMA).collect()
    assert {unquote(Path(row.file).name): row[1:] for row in audit} == {
        "whole": (2, "ok"),
        "older": (2, "ok"),
        "no os": (2, "missing:os"),
        "retyped": (2, "missing:addons,type:cpus"),
        "torn": (None, "unreadable"),
        "tiny": (None, "unreadable"),
    }


def test_audit_does_not_read_data(spark, export, capsys):
    audit_files(spark, str(export), DECLARED_SCHEMA).explain("formatted")
    assert "ReadSchema: struct<>" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("column", "complaint"),
    [
        ("os", "no%20os has no column os"),
        ("addons", "retyped has no column addons"),
        ("cpus", "retyped stores cpus as string, not int"),
    ],
)
def test_schema_mismatch_error_includes_file_name(spark, export, column, complaint):
    with pytest.raises(ValueError, match=complaint):
        read_parquet(spark, str(export), DECLARED_SCHEMA, ["id", column])


def test_read_validates_single_file(spark, export):
    with pytest.raises(ValueError, match="no os has no column os"):
        read_parquet(spark, str(export / "no os"), DECLARED_SCHEMA)


def test_read_ignores_mismatches_in_unselected_columns_but_rejects_corrupt_files(
    spark, export
):
    assert len(read_parquet(spark, str(export), DECLARED_SCHEMA, ["id"]).collect()) == 8
    with pytest.raises(ValueError, match="does not have the same columns"):
        read_parquet(spark, str(export), DECLARED_SCHEMA, ["id"], by_position=True)
    (export / "torn").write_bytes(b"PAR1 and no more")
    with pytest.raises(ValueError, match="torn is damaged"):
        read_parquet(spark, str(export), DECLARED_SCHEMA, ["id"])


def test_read_supports_partition_columns_and_unsigned_integers(spark, tmp_path):
    write_file(
        tmp_path / "os=BSD" / "one", os=None, cpus=pa.array([1, 2**31], pa.uint32())
    )
    loaded_df = read_parquet(spark, str(tmp_path), schema_of(os=STRING, cpus=BIGINT))
    assert loaded_df.collect() == [("BSD", 1), ("BSD", 2**31)]
    assert (
        audit_files(spark, str(tmp_path), DECLARED_SCHEMA).first().verdict
        == "type:cpus"
    )
