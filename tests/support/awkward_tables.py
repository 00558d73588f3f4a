"""Generate small, synthetic versions of the standard tables that consist mostly of edge cases.

Values are drawn from small pools, so ties, nulls, duplicates and shared days are common. Each table
is skewed, with one hot key accounting for about a third of the rows.
"""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from daychain.functions.dates import DAY_MS, midnight_ms
from daychain.sources.tables import TABLES, table_path
from tests.support import builders
from tests.support.builders import (
    EDGE_CASE_DATES,
    PREVIOUS_SESSIONS_KEY,
    active_day,
    day_row,
    lineage_row,
)

MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "2",
    '{"version":2',
    "<html>",
    '{"version":2} x',
]
TEXTS = [
    "release",
    "Release",
    "release ",
    "",
    "UA",
    "0",
    "\u00e9",
    "e\u0301",
    'a\t"b"\\\r\n',
]
DATE_CODES = [
    None,
    -1,
    0,
    99999,
    20140230,
    20130523,
    *range(20140201, 20140228, 3),
    2**31 - 1,
]
PING_DATES = [
    None,
    *EDGE_CASE_DATES[:6],
    "🦉",
    "～",
    "2014-02-11",
    "2014-02-12",
    "2014-03-01",
    "2014-03-01",
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    rows_by_table = {
        "report_cells": generate_cells(rng),
        "export_lines": generate_lines(rng),
        "raw_reports": generate_reports(rng),
        "archive_wide": generate_wide_rows(rng),
        "archive_lineage": generate_lineage_rows(rng),
        "archive_days": generate_day_rows(rng),
    }
    write_tables(data_dir, rows_by_table)


def write_tables(data_dir: Path, rows_by_table: dict[str, list]) -> None:
    """Write all standard tables. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in TABLES.items():
        table = builders.make_arrow_table(schema, rows_by_table.get(name, []))
        pq.write_table(table, table_path(str(data_dir), name))


def generate_reports(rng: random.Random, count: int = 300) -> list[tuple]:
    return _add_duplicates(
        list(zip(_ids(rng, count), _generate_payloads(rng, count))), rng
    )


def generate_cells(rng: random.Random, count: int = 400) -> list[tuple]:
    ids = _ids(rng, count // 2)
    days = [date(2014, 1, 1), date(2014, 1, 15), date(2014, 2, 12), date(2014, 3, 6)]
    boundaries = [0, *map(midnight_ms, days)]
    uploads = {}
    for payload in _generate_payloads(rng, count):
        near_boundary = rng.choice(boundaries) + rng.choice([-1, 0, 1])
        timestamp = rng.choice(
            [near_boundary, boundaries[1] + rng.randrange(-3 * DAY_MS, 20 * DAY_MS)]
        )
        uploads["fallback" if rng.random() < 0.35 else rng.choice(ids), timestamp] = (
            payload
        )
    return _add_duplicates([(*key, payload) for key, payload in uploads.items()], rng)


def generate_lines(rng: random.Random, count: int = 300) -> list[tuple]:
    ids = ["", "", "twice", "twice", " spaced ", '"quoted"', "é"]
    complete_lines = [
        f"{rng.choice([*ids, f'r{n}', f'r{n}'])}\t{(payload or '').replace('\n', ' ')}"
        for n, payload in enumerate(_generate_payloads(rng, count))
    ]
    return _add_duplicates(
        [(line,) for line in [*complete_lines, "", "", "\t", "\t\t", "torn", " "]], rng
    )


def generate_wide_rows(rng: random.Random, count: int = 200) -> list[dict]:
    def generate_addon() -> dict | None:
        attributes = {
            "name": rng.choice(
                [None, "common", "common", "common", "🦉", "～", *TEXTS]
            ),
            "version": rng.choice([None, "1.0", ""]),
            "userDisabled": rng.choice([None, "true", "false", "True"]),
        }
        addon = {key: value for key, value in attributes.items() if rng.random() < 0.9}
        return rng.choice([None, *[addon] * 9])

    many_addons = [{"name": f"addon{n}"} for n in range(70)]
    rows = [
        {
            "id": report_id,
            "valid": rng.random() < 0.9,
            "version": 2,
            "last_code": rng.choice(DATE_CODES),
            "this_code": rng.choice(DATE_CODES),
            **_generate_platform(rng),
            "addons": (
                many_addons
                if n % 25 == 0
                else [generate_addon() for _ in range(rng.randrange(6))]
            ),
            "cpus": rng.choice([-1, 0, 1, 4, 2**31 - 1]),
            "memory_in_mb": rng.choice([-5, 0, 0, 512, 1024, 4096, 2**31 - 1]),
            "arch": rng.choice(TEXTS),
        }
        for n, report_id in enumerate(_ids(rng, count))
    ]
    return _add_duplicates(rows, rng)


def generate_lineage_rows(rng: random.Random, count: int = 400) -> list[dict]:
    """Generate lineage rows, including chains truncated mid-token and mismatched day counts."""
    rows = []
    for report_id in _ids(rng, count):
        chain = rng.choice("AAAAAABCDEFGHIJKL") + "".join(
            rng.choices("aab", k=rng.randrange(6))
        )
        row = lineage_row(
            report_id,
            chain,
            **_generate_platform(rng),
            valid=rng.random() < 0.95,
            chosen_date=rng.choice(["", *["2014-01-01"] * 15]),
            last_code=rng.choice(DATE_CODES[:5]),
            this_code=rng.choice(DATE_CODES),
            country=rng.choice([None, *TEXTS]),
        )
        if rng.random() < 0.15:
            row["ndays_with_session_data"] = rng.randrange(-1, 8)
        if rng.random() < 0.1 and len(chain) > 1:
            row["checksum_all"] = row["checksum_all"][:-3]
        rows.append(row)
    return _add_duplicates(rows, rng)


def generate_day_rows(rng: random.Random, count: int = 250) -> list[dict]:
    """Generate day rows, including reports whose rows have conflicting report-level fields."""
    rows = []
    for report_id in _ids(rng, count):
        first_day = rng.randrange(300)
        checksums = [
            f"day{n}" for n in range(first_day, first_day + rng.randrange(1, 5))
        ]
        if rng.random() < 0.5:
            checksums = ["image", *checksums[: rng.random() < 0.1]]
        report = {
            **_generate_platform(rng),
            "thisping": rng.choice(PING_DATES),
            "active_days": rng.randrange(1, 3),
            "total_time": rng.choice([-(2**31), -1, 0, 50, 2**31 - 1]),
            "first_paint": rng.choice([-1, 0, rng.randrange(5000)]),
            "country": rng.choice([None, "", "DE"]),
        }
        for checksum in checksums:
            overrides = rng.choice(
                [*[{}] * 8, {"thisping": rng.choice(PING_DATES)}, {"os": "BSD"}]
            )
            rows.append(day_row(report_id, checksum, **{**report, **overrides}))
    return _add_duplicates(rows, rng)


def _generate_payloads(rng: random.Random, count: int) -> list[str | None]:
    mutated_reports = [
        *builders.generate_single_mutations(
            builders.desktop_report({"2014-01-03": active_day(10)}, "2014-01-05")
        ),
        *builders.generate_single_mutations(builders.mobile_report()),
    ]

    def generate_day(client: int, n: int) -> dict:
        edge_cases = [
            active_day(client, n, crashes=1),
            active_day(9),
            {PREVIOUS_SESSIONS_KEY: {"_v": 3}},
            {},
        ]
        return rng.choice([active_day(client, n)] * 7 + edge_cases)

    def generate_report() -> dict:
        client = rng.choice([0, 0, 0, 0, *range(1, 9)])
        start = rng.choice([0, 0, 0, 1, 3])
        days = {
            str(date(2013, 9, 1) + timedelta(days=27 * n + client)): generate_day(
                client, n
            )
            for n in range(start, start + rng.randrange(6))
        }
        return builders.desktop_report(
            days, rng.choice(["2014-01-05", "2014-01-09", *PING_DATES[:4]])
        )

    def generate_payload() -> str | None:
        draw = rng.random()
        if draw < 0.08:
            return rng.choice(MALFORMED_PAYLOADS)
        return builders.to_randomized_json(
            rng.choice(mutated_reports) if draw < 0.45 else generate_report(), rng
        )

    return [generate_payload() for _ in range(count)]


def _generate_platform(rng: random.Random) -> dict:
    return {
        "app_version": rng.choice(["26.0", "27.0", "UA"]),
        "channel": rng.choice(TEXTS),
        "os": rng.choice(["Linux", "WINNT"]),
        "xpcomabi": rng.choice(["x86", ""]),
    }


def _ids(rng: random.Random, count: int) -> list[str]:
    """Return distinct IDs that sort differently in code point order and UTF-16 order."""
    return [
        f"{rng.choice(['r', 'r', 'R', '🦉', '～', 'a\tb'])}{n}" for n in range(count)
    ]


def _add_duplicates(rows: list, rng: random.Random) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows
