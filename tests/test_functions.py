"""Test the SQL expression helpers for dates, sort order and quoting."""

from datetime import date

import pytest

from daychain.functions.dates import (
    code_to_date,
    date_code,
    date_status,
    is_valid_date,
    midnight_ms,
    utc_date,
)
from daychain.functions.ordering import (
    greatest_text_first,
    largest_first,
    nulls_last,
    rank,
)
from daychain.functions.quoting import identifier, literal
from daychain.schemas import BIGINT, INT, STRING, schema_of
from tests.support.builders import AS_OF, make_df


def evaluate(spark, expression, data_type, values):
    df = make_df(spark, schema_of(x=data_type), [(value,) for value in values])
    return dict(df.selectExpr("x", expression).collect())


def test_date_strings_map_to_status_and_code(spark):
    expected = {
        None: ("misshapen", -1),
        "2014-3-1": ("misshapen", -1),
        "2014/03/01": ("misshapen", -1),
        "2014-03-01 ": ("misshapen", -1),
        "abcd-ef-gh": ("garbled", None),
        "2014-03-1 ": ("garbled", None),
        "2013-05-22": ("too_old", 0),
        "2013-05-23": ("ok", 20130523),
        "2014-03-08": ("ok", 20140308),
        "2014-03-09": ("future", 99999),
        "2014-13-01": ("future", 99999),
        "2014-02-30": ("impossible", None),
        "2013-13-01": ("impossible", None),
    }
    status_and_code = f"struct({date_status('x', AS_OF)}, {date_code('x', AS_OF)})"
    assert evaluate(spark, status_and_code, STRING, expected) == expected
    is_valid = evaluate(spark, is_valid_date("x", AS_OF), STRING, expected)
    assert {text for text in is_valid if is_valid[text]} == {"2013-05-23", "2014-03-08"}


def test_code_to_date_converts_only_valid_codes(spark):
    expected = {
        **dict.fromkeys(
            [None, -1, 0, 99999, 20130522, 20140230, 20141301, 20140100, 100000101]
        ),
        20130523: date(2013, 5, 23),
        99991231: date(9999, 12, 31),
    }
    assert evaluate(spark, code_to_date("x"), INT, expected) == expected


def test_upload_dates_are_utc(spark):
    expected = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        midnight_ms(AS_OF) - 1: date(2014, 3, 5),
        midnight_ms(AS_OF): AS_OF,
    }
    assert evaluate(spark, utc_date("x"), BIGINT, expected) == expected


@pytest.mark.parametrize(
    "ordering, kind, in_order",
    [
        (
            greatest_text_first,
            STRING,
            ["🦉", "～", "é", "b", "ab", "a\0", "a", " ", "\0", "", None],
        ),
        (largest_first, INT, [2**31 - 1, 1, 0, -1, -(2**31), None]),
        (nulls_last, STRING, ["", "a", None]),
    ],
)
def test_sort_order(spark, ordering, kind, in_order):
    df = make_df(spark, schema_of(x=kind), [(value,) for value in reversed(in_order)])
    ranked_df = df.selectExpr("x", f"{rank([ordering('x')])} AS rank").orderBy("rank")
    assert [row.x for row in ranked_df.collect()] == in_order


def test_quoting_escapes_special_characters(spark):
    text = "it's a `\\n` \\' test\n"
    row = spark.sql(f"SELECT {literal(text)} AS {identifier(text)}").first()
    assert row.asDict() == {text: text}
