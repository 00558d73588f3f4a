"""Tests for sessions, crashes, searches and rejections against hand-computed results on synthetic reports."""

import json
import random
from datetime import date
from pathlib import Path

from daychain import schemas
from daychain.plans import lineage, reports
from daychain.sources.text import read_typed_text
from tests.support import plain_payloads
from tests.support.builders import (
    ABSENT,
    AS_OF,
    CURRENT_SESSION_KEY,
    PREVIOUS_SESSIONS_KEY,
    with_value_at,
    active_day,
    desktop_report,
    make_df,
    mobile_report,
    to_randomized_json,
    generate_single_mutations,
)
from tests.support.comparison import assert_same_rows

SEARCH_COUNTS_KEY = "org.example.searches.counts"


def make_reports_df(spark, **payloads):
    """Build a reports DataFrame with each keyword as a report ID.

    Every row is included twice to check that duplicates are counted only once.
    """
    rows = [
        (report_id, json.dumps(payload) if isinstance(payload, dict) else payload)
        for report_id, payload in payloads.items()
    ]
    return make_df(spark, schemas.REPORTS, rows * 2)


def test_sessions_come_from_top_ranked_report_per_day(spark, output):
    malformed_day = {
        PREVIOUS_SESSIONS_KEY: {
            "main": [5, "6", 1.5],
            "cleanTotalTime": [-1],
            "cleanActiveTicks": 3,
        }
    }
    older_report = desktop_report(
        {"2014-03-01": malformed_day, "2013-06-01": active_day(7)}, ping="2014-03-02"
    )
    newer_report = desktop_report(
        {
            "2014-03-01": malformed_day,
            "2014-02-30": active_day(1),
            "2014-03-02": active_day(),
        }
    )
    sessions_df = reports.export_sessions(
        make_reports_df(spark, a=older_report, b=newer_report, c="{"), AS_OF, output
    )
    release = ("27.0", "release", "Linux")
    expected = [
        ("a", date(2013, 6, 1), 1, *release, 7, 70, None, 1),
        ("b", date(2014, 3, 1), 1, *release, 5, -1, None, 2),
        ("b", date(2014, 3, 1), 2, *release, 6, None, None, 2),
        ("b", date(2014, 3, 1), 3, *release, None, None, None, 2),
    ]
    assert_same_rows(sessions_df.collect(), expected)


def test_crash_rates_count_only_heads_including_inactive_days(spark, output):
    ancestor_days = {"2014-02-24": active_day(180, crashes=1)}
    head_days = {
        **ancestor_days,
        "2014-03-02": active_day(180, crashes="2"),
        "2014-03-03": {"crashes": 4},
    }
    other_days = {
        "2014-02-25": active_day(360, -1, crashes=-5),
        "2013-09-06": active_day(1, crashes=9),
    }
    reports_df = make_reports_df(
        spark,
        **dict(zip("abc", map(desktop_report, (ancestor_days, head_days, other_days)))),
    )
    expected = [
        (date(2014, 2, 24), "release", "Linux", 2, 1, 3, 7200, 1.5),
        (date(2014, 3, 3), "release", "Linux", 1, 1, 4, 0, None),
    ]
    assert_same_rows(
        reports.crash_report(reports_df, AS_OF, AS_OF, output).collect(), expected
    )
    assert_same_rows(read_typed_text(spark, output).collect(), expected)


def test_search_shares_are_grouped_by_key_prefix_before_last_dot(spark, output):
    counts = {
        "_v": 2,
        "x.org.bar": 2,
        "x.org.menu": "1",
        "plain": 1,
        "none.bar": 0,
        "odd.bar": 1.5,
    }
    report_a = desktop_report(
        {
            "2014-03-01": active_day(1, **{SEARCH_COUNTS_KEY: counts}),
            "2014-02-01": {SEARCH_COUNTS_KEY: 3},
        }
    )
    report_b = desktop_report(
        {"2014-03-02": active_day(2), "2014-03-03": {SEARCH_COUNTS_KEY: {"plain.": 4}}}
    )
    reports_df = make_reports_df(
        spark, a=report_a | {"geoCountry": None}, b=report_b | {"geoCountry": None}
    )
    march = date(2014, 3, 1)
    expected = [
        (march, None, "x.org", 3, 1, 3 / 8),
        (march, None, "plain", 5, 2, 5 / 8),
    ]
    assert_same_rows(
        reports.search_report(reports_df, AS_OF, AS_OF, output).collect(), expected
    )
    assert_same_rows(read_typed_text(spark, output).collect(), expected)


def test_match_runs_detects_moved_split_merged_and_expired_histories(spark, output):
    days_by_id = {
        "a": ["08-01", "10-01"],
        "b": ["08-01", "10-02"],
        "c": ["08-01"],
        "d": ["10-01"],
    }
    days_by_id |= {"e": ["10-01"], "f": ["08-02", "11-01"], "none": ["06-01"]}
    payloads = {
        report_id: desktop_report(
            {f"2013-{day}": active_day(1) for day in days_by_id[report_id]}
        )
        for report_id in days_by_id
    }
    reports_df = make_reports_df(spark, **payloads)
    matched_df = lineage.match_runs(reports_df, date(2014, 1, 15), AS_OF, AS_OF, output)
    expected = [
        (1, "moved", True, True),
        (1, "moved", True, False),
        (1, "expired", True, False),
        (2, "same", False, True),
        (1, "moved", False, False),
    ]
    assert_same_rows([row[2:] for row in matched_df.collect()], expected)


def test_each_job_reports_first_applicable_rejection_reason(spark, output):
    valid_report = desktop_report()
    no_app_report = with_value_at(desktop_report({"x": 1}), ["geckoAppInfo"], ABSENT)
    cases = {
        "a": (None, "empty empty empty"),
        "b": ("{", "unreadable unreadable unreadable"),
        "c": (mobile_report(), "version version version"),
        "d": (with_value_at(valid_report, ["data"], {}), "no_last no_last no_last"),
        "e": (
            with_value_at(valid_report, ["data", "days"], []),
            "no_days no_days no_days",
        ),
        "f": (desktop_report(ping="abcd-ef-gh"), "bad_ping bad_ping -"),
        "g": (no_app_report, "no_anchor no_app bad_day"),
        "h": (
            desktop_report({"abcd-ef-gh": {}}),
            "bad_day_key bad_day_key no_active_day",
        ),
        "i": (desktop_report({"2014-03-01": 1}), "bad_day bad_day bad_day"),
        "j": (
            with_value_at(
                valid_report, ["data", "last", CURRENT_SESSION_KEY, "main"], "x"
            ),
            "- - bad_timing",
        ),
        "k": (with_value_at(valid_report, ["geckoAppInfo"], None), "- no_app no_app"),
        "l": (valid_report, "- - -"),
    }
    reports_df = make_reports_df(
        spark, **{report_id: payload for report_id, (payload, _) in cases.items()}
    )
    expected = [
        (report_id, profile, reason in ("no_anchor", "no_active_day"), reason)
        for report_id, (_, reasons) in cases.items()
        for profile, reason in zip(("dedup", "lineage", "day"), reasons.split())
        if reason != "-"
    ]
    rejected_df = reports.explain_rejections(reports_df, AS_OF, AS_OF, output)
    assert_same_rows(rejected_df.drop("val").collect(), expected)
    assert Path(output, "profile=lineage").is_dir()


def test_rejections_match_reports_excluded_by_each_job(spark, output):
    rng = random.Random(0)
    payloads = {
        str(n): to_randomized_json(report, rng)
        for n, report in enumerate(generate_single_mutations(desktop_report()))
    }
    is_accepted_by = {
        "dedup": lambda payload: plain_payloads.dedup_row(payload)[8],
        "lineage": lambda payload: plain_payloads.lineage_row(payload)[10],
        "day": plain_payloads.day_rows,
    }
    expected = [
        (report_id, job, payload)
        for report_id, payload in payloads.items()
        for job in is_accepted_by
        if not is_accepted_by[job](payload)
    ]
    rejected_df = reports.explain_rejections(
        make_reports_df(spark, **payloads), AS_OF, AS_OF, output
    )
    assert_same_rows(rejected_df.select("id", "profile", "val").collect(), expected)
