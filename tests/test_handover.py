"""Test that tables round-trip through text unchanged. The malformed lines are synthetic."""

from pathlib import Path

from daychain import cli, schemas
from daychain.plans.handover import text_to_table
from daychain.session import settings
from daychain.sources.tables import load_table, table_path
from daychain.sources.text import read_typed_text, write_typed_text
from tests.support.builders import make_df
from tests.support.comparison import assert_same_rows

TEXTS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "[a]",
    '"',
    "\\",
    "a\tb\r\nc",
    "\N{BOM}\x00\x85🦉",
]
ALL_TYPES_SQL = """
    SELECT * FROM VALUES
        (X'FF090A', TIMESTAMP '2014-03-09 02:30:00.000001Z', TIMESTAMP_NTZ '1900-01-01 00:00:01.5',
         DATE '0001-01-01', double('nan'), float(0.1), 1.500BD, true, -9223372036854775807L,
         map(1, array('', NULL))),
        (X'', NULL, NULL, NULL, double('-inf'), NULL, 0.000BD, false, 0L, map()),
        (NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL)
    AS (bytes, `sent.at`, local, day, ratio, share, price, flag, n, lists)"""


def test_delimiters_empty_strings_and_nulls_round_trip(spark, output):
    rows = [(left, right) for left in TEXTS for right in TEXTS]
    write_typed_text(make_df(spark, schemas.REPORTS, rows), output, exact=True)
    loaded_df = read_typed_text(spark, output)
    assert loaded_df.schema == schemas.REPORTS
    assert_same_rows(loaded_df.collect(), rows)


def test_very_long_value_round_trips(spark, output):
    write_typed_text(
        spark.range(1).selectExpr("repeat(id, 21000000) AS val"), output, exact=True
    )
    assert read_typed_text(spark, output).selectExpr("length(val)").collect() == [
        (21_000_000,)
    ]


def test_all_types_round_trip_across_time_zones(spark, tmp_path, output):
    source_df = spark.sql(ALL_TYPES_SQL)
    text_dir = str(tmp_path / "text")
    write_typed_text(source_df, text_dir, exact=True)
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        valid_df, rejected_df = text_to_table(spark, text_dir, output)
    assert rejected_df.collect() == [] and valid_df.dtypes == source_df.dtypes
    assert sorted(map(repr, valid_df.collect())) == sorted(
        map(repr, source_df.collect())
    )


def test_malformed_lines_are_quarantined_with_reasons(spark, tmp_path, output):
    text_dir = tmp_path / "text"
    source_df = spark.sql(
        "SELECT 'a' AS id, 1 AS n, named_struct('x', 1, 'y', 2) AS point"
    )
    write_typed_text(source_df, str(text_dir))
    errors_by_line = {
        "": "fields:1",
        "b\t2": "fields:2",
        "b\t2\t{}\tmore": "fields:4",
        "c\ttwo\t{}": "type:n",
        'd\t3\t{"x":1,"y"': "type:point",
        'e\t1e99\t{"x":1,"y":"two"}': "type:n,type:point",
    }
    (text_dir / "later.txt").write_text(
        "".join(f"{line}\n" for line in [*errors_by_line, "\t\t"])
    )
    valid_df, rejected_df = text_to_table(spark, str(text_dir), output)
    assert_same_rows(valid_df.collect(), [("a", 1, (1, 2)), (None, None, None)])
    assert_same_rows(rejected_df.collect(), errors_by_line.items())


def test_cli_round_trips_wide_table(spark, awkward_dir, tmp_path, output):
    source = table_path(awkward_dir, "archive_wide")
    text_dir = tmp_path / "text"
    options = ["--schema=archive_wide", "--codec=gzip", "--max-file-bytes=2000"]
    cli.main(["table-to-text", f"--source={source}", f"--output={text_dir}", *options])
    cli.main(["text-to-table", f"--source={text_dir}", f"--output={output}"])
    assert len(list(Path(text_dir).rglob("*.gz"))) > 1
    expected = load_table(spark, awkward_dir, "archive_wide").collect()
    assert_same_rows(spark.read.parquet(output).collect(), expected)
