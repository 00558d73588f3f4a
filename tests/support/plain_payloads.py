"""Pure-Python reference implementation of payload parsing, used to verify the Spark expressions."""

import hashlib
import json
import re
import zlib
from datetime import date, timedelta

from tests.support.builders import (
    ADDONS_KEY,
    AS_OF,
    CURRENT_SESSION_KEY,
    PREVIOUS_SESSIONS_KEY,
    SYSINFO_KEY,
)

APP_KEYS = (
    "version",
    "updateChannel",
    "os",
    "xpcomabi",
    "platformBuildID",
    "appBuildID",
)
TIMING_KEYS = (
    "startDay",
    "activeTicks",
    "totalTime",
    "main",
    "firstPaint",
    "sessionRestored",
)


class InvalidPayload(Exception):
    """Raised when a payload is malformed or missing required data."""


def wide_row(text: str | None) -> tuple:
    try:
        report, version = _parse_report(text, versions=(2, 3))
        app_parent = (
            report if version == 2 else _section(report, "environments", "current")
        )
        environment = _section(report, "data", "last") if version == 2 else app_parent
        section = _section(environment, ADDONS_KEY)
        addons = [
            {
                **{
                    key: _to_text(value)
                    for key, value in _section(section, name).items()
                },
                "name": name,
            }
            for name in sorted(section.keys() - {"_v"})
        ]
        sysinfo = _optional_section(environment, SYSINFO_KEY)
        hardware = [_parse_int(sysinfo.get(key), 0) for key in ("cpuCount", "memoryMB")]
        app = _app_fields(_optional_section(app_parent, "geckoAppInfo"))[:4]
        arch = _to_text(sysinfo.get("architecture")) or "UA"
        return (
            True,
            version,
            *_ping_codes(report),
            *app,
            addons,
            *hardware,
            arch,
            text,
        )
    except InvalidPayload:
        return (False, 0, 0, 0, *"0000", [], 0, 0, "0", text)


def dedup_row(text: str | None) -> tuple:
    try:
        report, days = _parse_history(text)
        day_texts = _window_texts(days)
        anchor = (_sha1(day_texts[0]), day_texts[0][:10]) if day_texts else ("", "")
        app = _app_fields(_optional_section(report, "geckoAppInfo"))[:4]
        return (True, 2, *_ping_codes(report), *app, *anchor, len(days), text)
    except InvalidPayload:
        return (False, 0, 0, 0, *"0000", "", "", 0, text)


def lineage_row(text: str | None) -> tuple:
    try:
        report, days = _parse_history(text)
        day_texts = _window_texts(days)
        checksum = _sha1(day_texts[0]) if day_texts else ""
        chain = checksum + "".join(
            f"{zlib.crc32(day.encode()):08x}" for day in day_texts[1:]
        )
        history = (checksum, chain, "".join(day_texts)[:10], len(days), len(day_texts))
        app = _app_fields(_section(report, "geckoAppInfo"))
        return (
            True,
            2,
            *_ping_codes(report),
            *app,
            *history,
            _to_text(report.get("geoCountry")),
        )
    except InvalidPayload:
        return (False, 0, 0, 0, *"000000", "", "", "", 0, 0, "U/A")


def day_rows(text: str | None) -> list[tuple]:
    try:
        report, days = _parse_history(text)
        sessions = {
            key: _optional_section(_section(days, key), PREVIOUS_SESSIONS_KEY)
            for key in days
        }
        active_days = [
            key + _canonical_json(session)
            for key, session in sessions.items()
            if session
        ]
        current_session = _optional_section(report["data"]["last"], CURRENT_SESSION_KEY)
        timings = [_parse_int(current_session.get(key), -1) for key in TIMING_KEYS]
        ping_dates = [
            _to_text(report.get(key)) for key in ("lastPingDate", "thisPingDate")
        ]
        prefix = (True, 2, *ping_dates, *_app_fields(_section(report, "geckoAppInfo")))
        suffix = (
            len(days),
            len(active_days),
            _to_text(report.get("geoCountry")),
            *timings,
        )
        return [
            (*prefix, hashlib.md5(day.encode()).hexdigest(), *suffix)
            for day in active_days
        ]
    except InvalidPayload:
        return []


def fingerprints(text: str) -> set[str]:
    """Return the key plus session JSON of each active day. The payload must be valid for dedup."""
    _, days = _parse_history(text)
    sessions = {
        key: _optional_section(_optional_section(days, key), PREVIOUS_SESSIONS_KEY)
        for key in days
    }
    return {
        key + _canonical_json(session) for key, session in sessions.items() if session
    }


def _parse_report(text: str | None, versions: tuple[int, ...]) -> tuple[dict, int]:
    def reject_duplicate_keys(pairs: list) -> dict:
        _require(len(dict(pairs)) == len(pairs))
        return dict(pairs)

    try:
        report = json.loads(
            text or "",
            object_pairs_hook=reject_duplicate_keys,
            parse_constant=lambda _: _require(False),
        )
    except ValueError as error:
        raise InvalidPayload from error
    version = _parse_int(_section(report).get("version"), 0)
    _require(version in versions)
    return report, version


def _parse_history(text: str | None) -> tuple[dict, dict]:
    report, _ = _parse_report(text, versions=(2,))
    _section(report, "data", "last")
    return report, _section(report, "data", "days")


def _window_texts(days: dict) -> list[str]:
    start_code = _date_code(str(AS_OF - timedelta(days=180)))
    days_by_date = {key: _section(days, key) for key in days if _date_code(key) != -1}
    return [
        key + _canonical_json(content)
        for key, content in sorted(days_by_date.items())
        if _optional_section(content, PREVIOUS_SESSIONS_KEY)
        and (_date_code(key) or 0) >= start_code
    ]


def _ping_codes(report: dict) -> list[int | None]:
    return [
        _date_code(_to_text(report.get(key)))
        for key in ("lastPingDate", "thisPingDate")
    ]


def _date_code(text: str | None) -> int | None:
    date_match = re.fullmatch("(....)-(..)-(..)", text or "", re.DOTALL)
    if not date_match:
        return -1
    digits = "".join(date_match.groups())
    _require(digits.isascii() and digits.isdigit())
    if digits < "20130523":
        return 0
    if digits > f"{AS_OF + timedelta(days=2):%Y%m%d}":
        return 99999
    try:
        date.fromisoformat(text)
    except ValueError:
        return None
    return int(digits)


def _parse_int(value, default: int) -> int:
    if value is None or value == "":
        return default
    _require(type(value) in (int, str) and re.fullmatch("-?[0-9]+", str(value)))
    _require(-(2**31) <= int(value) < 2**31)
    return int(value)


def _app_fields(section: dict) -> list[str]:
    return [_to_text(section.get(key)) or "UA" for key in APP_KEYS]


def _section(node, *keys: str) -> dict:
    _require(isinstance(node, dict))
    return _section(node.get(keys[0]), *keys[1:]) if keys else node


def _optional_section(node: dict, key: str) -> dict:
    return node[key] if isinstance(node.get(key), dict) else {}


def _to_text(value) -> str | None:
    return value if value is None or isinstance(value, str) else _canonical_json(value)


def _canonical_json(value) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _sha1(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()


def _require(condition) -> None:
    if not condition:
        raise InvalidPayload
