"""Builders for test reports and table rows. All data is synthetic, including the corrupt records."""

import copy
import json
import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import getitem

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daychain import Lookback, schemas

AS_OF = date(2014, 3, 6)
LOOKBACK = Lookback(start_date=AS_OF, as_of=AS_OF)

ADDONS_KEY = "org.example.addons.active"
SYSINFO_KEY = "org.example.sysinfo.sysinfo"
CURRENT_SESSION_KEY = "org.example.appSessions.current"
PREVIOUS_SESSIONS_KEY = "org.example.appSessions.previous"

ABSENT = object()

EDGE_CASE_VALUES = [
    *(
        ABSENT,
        None,
        "",
        "word",
        " 4",
        "+4",
        "007",
        "-3",
        "4.0",
        "٤",
        "2",
        "3",
        "tab\there",
    ),
    *(0, 1, 3, -1, 2**31 - 1, 2**31, 10**25, 2.5, True),
    *([], [1, "2"], {}, {"b": 1, "a": {"é": None}}),
]
EDGE_CASE_DATES = [
    *("", "_v", "2014-3-1", "2014/03/01", "2014-03-01 ", "2014-03-0\n", "2014-03-01\n"),
    *(
        "abcd-ef-gh",
        "２014-03-01",
        "201🦉-03-01",
        "2013-05-22",
        "2013-05-23",
        "2013-09-06",
    ),
    *(
        "2013-09-07",
        "2014-02-30",
        "2013-13-01",
        "2014-03-08",
        "2014-03-09",
        "2014-13-01",
    ),
]


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from ``rows``, given as dicts or tuples."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_arrow_table(
    schema: StructType, rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(schema))


def active_day(*startup_times: int, **others) -> dict:
    """Build an active day with one session per startup time."""
    session = {
        "_v": 3,
        "main": list(startup_times),
        "cleanTotalTime": [10 * time for time in startup_times],
    }
    return {PREVIOUS_SESSIONS_KEY: session, **others}


def desktop_report(days: Mapping | None = None, ping: str = "2014-03-04") -> dict:
    """Build a version 2 payload that every job accepts."""
    return {
        "version": 2,
        "lastPingDate": "2014-01-02",
        "thisPingDate": ping,
        "geoCountry": "DE",
        "geckoAppInfo": {
            "version": "27.0",
            "updateChannel": "release",
            "os": "Linux",
            "xpcomabi": "x86_64",
            "platformBuildID": "0012",
            "appBuildID": "0013",
        },
        "data": {
            "last": {
                ADDONS_KEY: {
                    "_v": 1,
                    "zeta": {
                        "name": "Shown name",
                        "userDisabled": False,
                        "version": "1.0",
                    },
                    "älpha": {"scope": 4, "version": None},
                },
                SYSINFO_KEY: {
                    "cpuCount": 4,
                    "memoryMB": 8192,
                    "architecture": "x86-64",
                },
                CURRENT_SESSION_KEY: {
                    "startDay": 16133,
                    "activeTicks": 0,
                    "totalTime": 90,
                    "firstPaint": 700,
                },
            },
            "days": dict(
                {"2014-03-01": active_day(10), "2014-03-02": active_day(20)}
                if days is None
                else days
            ),
        },
    }


def mobile_report() -> dict:
    """Build a version 3 payload, which only the warehouse accepts."""
    desktop = desktop_report()
    current = {"geckoAppInfo": desktop["geckoAppInfo"], **desktop["data"]["last"]}
    return {
        "version": 3,
        "thisPingDate": "2014-03-04",
        "environments": {"current": current},
    }


def with_value_at(report: dict, path: Sequence[str], value) -> dict:
    """Return a copy of ``report`` with ``path`` set to ``value``. Pass ``ABSENT`` to delete the field."""
    report = copy.deepcopy(report)
    parent = reduce(getitem, path[:-1], report)
    if value is ABSENT:
        del parent[path[-1]]
    else:
        parent[path[-1]] = value
    return report


def to_randomized_json(report: dict, rng: random.Random) -> str:
    """Serialize ``report`` to JSON with random key order, whitespace and escaping."""

    def shuffle_keys(value):
        if not isinstance(value, dict):
            return value
        return {
            key: shuffle_keys(value[key]) for key in rng.sample(list(value), len(value))
        }

    indent = rng.choice([None, None, 1, "\t"])
    return json.dumps(
        shuffle_keys(report), indent=indent, ensure_ascii=rng.random() < 0.5
    )


def generate_single_mutations(report: dict) -> Iterator[dict]:
    """Yield a copy of ``report`` per field and edge-case value, then copies with edge-case dates."""
    for path in _member_paths(report):
        for value in EDGE_CASE_VALUES:
            yield with_value_at(report, path, value)
    for date_str in EDGE_CASE_DATES:
        yield with_value_at(report, ["thisPingDate"], date_str)
        yield with_value_at(report, ["lastPingDate"], date_str)
        if "data" in report:
            for day_data in (active_day(5), {"crashes": 1}, 7):
                yield with_value_at(report, ["data", "days", date_str], day_data)


def lineage_row(report_id: str, chain: str, **values) -> dict:
    """Build a lineage row in which each letter of ``chain`` represents one day's hash."""
    row = {
        **dict.fromkeys(schemas.APP_COLUMNS, "UA"),
        "id": report_id,
        "valid": True,
        "version": 2,
        "last_code": 20140101,
        "this_code": 20140201,
        "checksum": chain[0] * 40,
        "checksum_all": chain[0] * 40 + "".join(letter * 8 for letter in chain[1:]),
        "chosen_date": "2014-01-01",
        "ndays": len(chain),
        "ndays_with_session_data": len(chain),
        "country": "DE",
    }
    return {**row, **values}


def day_row(
    report_id: str,
    checksum: str,
    thisping: str | None = "2014-03-01",
    active_days: int = 1,
    total_time: int = 10,
    **values,
) -> dict:
    """Build a row for the day table."""
    row = {
        **dict.fromkeys(schemas.APP_COLUMNS, "UA"),
        **dict.fromkeys(schemas.TIMING_COLUMNS, -1),
        "id": report_id,
        "valid": True,
        "version": 2,
        "lastping": None,
        "thisping": thisping,
        "checksum": checksum,
        "ndays": active_days,
        "ndays_with_session_data": active_days,
        "country": "DE",
        "total_time": total_time,
    }
    return {**row, **values}


def _member_paths(node: dict, path: tuple[str, ...] = ()) -> Iterator[tuple[str, ...]]:
    for key, value in node.items():
        yield (*path, key)
        if isinstance(value, dict):
            yield from _member_paths(value, (*path, key))
