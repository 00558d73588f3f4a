"""Test the analysis queries on small synthetic tables against hand-computed results."""

import json

import pytest

from daychain.queries import (
    activity,
    fingerprints,
    lineage,
    orphans,
)
from tests.support.awkward_tables import write_tables
from tests.support.builders import active_day, day_row, desktop_report, lineage_row
from tests.support.comparison import assert_same_rows


def wide_row(
    report_id: str, cpus: int, memory_mb: int, *addons: dict, valid: bool = True
) -> dict:
    platform = {"app_version": "27", "channel": "beta", "os": "Linux", "xpcomabi": "x"}
    hardware = {"arch": "x86", "cpus": cpus, "memory_in_mb": memory_mb}
    return {
        "id": report_id,
        "valid": valid,
        **platform,
        **hardware,
        "addons": list(addons),
    }


ON, OFF = (
    {"name": "ad", "version": "1", "userDisabled": flag} for flag in ("false", "true")
)
TAB, ZIP = {"name": "tab"}, {"name": "zip"}
WIDE_ROWS = [
    *(wide_row(f"w{n}", 2, 1000 * n, ON, TAB) for n in (1, 2, 3, 4)),
    wide_row("w5", 0, 9000, OFF, TAB, ZIP),
    wide_row("w6", 7, 0, TAB),
    wide_row("w7", -1, -1),
    wide_row("bad", 9, 9, ON, TAB, valid=False),
]

# History A goes from version 26 to 27 and back, with a fork; history X has one report.
LINEAGE_ROWS = [
    lineage_row("a1", "AB", this_code=20140110, app_version="26"),
    lineage_row("a2", "AB", this_code=20140110, app_version="26", last_code=-1),
    lineage_row("a3", "ABC", this_code=20140120, app_version="27"),
    lineage_row("a4", "AD", this_code=20140130, app_version="26", channel="beta"),
    lineage_row("x1", "X", app_version="27"),
    lineage_row("bad", "A", valid=False),
]

# r2 duplicates r1; r3 extends it and updates a day; r4 is a separate, old history; r5 is malformed.
SHORT_HISTORY = {"2014-02-17": active_day(1), "2014-02-18": active_day(2, 3)}
LONG_HISTORY = {
    **SHORT_HISTORY,
    "2014-02-18": active_day(2, 3, crashes=1),
    "2014-03-03": active_day(4),
}
REPORTS = [
    ("r1", json.dumps(desktop_report(SHORT_HISTORY, "2014-02-19"))),
    ("r2", json.dumps(desktop_report(SHORT_HISTORY, "2014-02-19"))),
    ("r3", json.dumps(desktop_report(LONG_HISTORY))),
    ("r4", json.dumps(desktop_report({"2013-12-20": active_day(5)}))),
    ("r5", "{"),
]
READABLE_IDS = ["r1", "r2", "r3", "r4"]

# Three reports share day k1, two of them also share k2, and a fourth has two unique days.
DAY_ROWS = [
    day_row("new", "k1", "2014-03-05", os="BSD", country=None),
    *(day_row("old", checksum) for checksum in ("k1", "k2")),
    *(day_row("twin", checksum, country="FR") for checksum in ("k1", "k2")),
    *(day_row("alone", checksum, None) for checksum in ("k3", "k4")),
]
ADDON_ATTRIBUTES = [
    *(
        ("zeta", "name", "zeta"),
        ("zeta", "userDisabled", "false"),
        ("zeta", "version", "1.0"),
    ),
    *(("älpha", "name", "älpha"), ("älpha", "scope", "4"), ("älpha", "version", None)),
]
APPLICATION = "27.0", "release", "Linux", "x86_64", "0012", "0013"


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    """Write the test tables with every row duplicated, to show which queries count duplicates."""
    data_dir = tmp_path_factory.mktemp("tiny")
    tables = {
        "archive_wide": WIDE_ROWS,
        "archive_lineage": LINEAGE_ROWS,
        "raw_reports": REPORTS,
    }
    tables["archive_days"] = DAY_ROWS
    write_tables(data_dir, {name: rows * 2 for name, rows in tables.items()})
    return str(data_dir)


def test_merged_histories_take_each_day_from_most_complete_copy(spark, tiny_dir):
    merged = (
        activity.merge_client_histories(spark, tiny_dir).orderBy("day_key").collect()
    )
    actual = [
        (*row[1:3], json.loads(row.day_json), row.copies, row.variants)
        for row in merged
    ]
    assert actual == [
        ("2013-12-20", "r4", active_day(5), 1, 1),
        ("2014-02-17", "r3", active_day(1), 3, 1),
        ("2014-02-18", "r3", active_day(2, 3, crashes=1), 3, 2),
        ("2014-03-03", "r3", active_day(4), 1, 1),
    ]


def test_day_fingerprints_ignore_non_session_data(spark, tiny_dir):
    rows = fingerprints.day_fingerprints(spark, tiny_dir).collect()
    shared = [
        (report_id, day_key, 3, "r1")
        for report_id in READABLE_IDS[:3]
        for day_key in SHORT_HISTORY
    ]
    unique = [("r3", "2014-03-03", 1, "r3"), ("r4", "2013-12-20", 1, "r4")]
    assert_same_rows(((*row[:2], *row[3:]) for row in rows), shared + unique)
    assert len({row.checksum for row in rows}) == 4


def test_head_records_are_joined_to_their_payloads(spark, tiny_dir):
    heads_df = lineage.fetch_head_payloads(spark, tiny_dir).drop("checksum")
    assert_same_rows(heads_df.collect(), [(*REPORTS[2], 3), (*REPORTS[3], 1)])
