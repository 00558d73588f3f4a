"""Validate client-reported dates and encode them as integers.

Client clocks and formats are unreliable, so only valid dates are stored as ``yyyymmdd``. Invalid
dates are stored as a sentinel value that identifies the problem.
"""

from dataclasses import dataclass
from datetime import date, timedelta

# Valid date range: from the first day of data collection to two days after the processing date.
FIRST_REPORT_DAY = date(2013, 5, 23)
CLOCK_SKEW_TOLERANCE = timedelta(days=2)

# Sentinel values for invalid dates.
MALFORMED_CODE = -1
TOO_OLD_CODE = 0
FUTURE_CODE = 99999

MIN_VALID_CODE = int(f"{FIRST_REPORT_DAY:%Y%m%d}")
LOOKBACK_DAYS = 180
DAY_MS = 24 * 60 * 60 * 1000


@dataclass(frozen=True)
class Lookback:
    """The date window used to compare histories.

    Clients discard old days, so two copies of a history only match on recent ones. The window
    starts ``days`` before ``start_date`` and ends at the latest date that is valid on ``as_of``.
    """

    start_date: date
    as_of: date
    days: int = LOOKBACK_DAYS

    @property
    def opens(self) -> date:
        return self.start_date - timedelta(days=self.days)

    def contains(self, text: str) -> str:
        """Check whether ``text`` is a calendar date within the window."""
        return is_valid_date(text, self.as_of, not_before=self.opens)


def has_date_format(text: str) -> str:
    """Check whether ``text`` has ten characters with dashes at positions 5 and 8. Never null."""
    return f"coalesce({text} LIKE '____-__-__', false)"


def is_non_numeric_date(text: str) -> str:
    """Check whether ``text`` matches the date format but has non-numeric parts. Never null."""
    return f"(NOT {_has_date_digits(text)} AND {has_date_format(text)})"


def is_valid_date(text: str, as_of: date, not_before: date = FIRST_REPORT_DAY) -> str:
    """Check whether ``text`` is a calendar date within the valid range for ``as_of``."""
    min_date = max(not_before, FIRST_REPORT_DAY)
    max_date = as_of + CLOCK_SKEW_TOLERANCE
    return f"""({text} >= '{min_date}' AND {text} <= '{max_date}' AND octet_length({text}) = 10
        AND {_has_date_digits(text)} AND try_cast({text} AS DATE) IS NOT NULL)"""


def date_code(text: str, as_of: date) -> str:
    """Encode a date: ``yyyymmdd`` if valid, null if non-numeric or nonexistent, else a sentinel."""
    return _case_by_status(
        text,
        as_of,
        misshapen=str(MALFORMED_CODE),
        too_old=str(TOO_OLD_CODE),
        future=str(FUTURE_CODE),
        ok=f"try_cast(replace({text}, '-') AS INT)",
    )


def date_status(text: str, as_of: date) -> str:
    """Return a date's validation status: the failure reason, or ``ok``."""
    statuses = _status_conditions(text, as_of)
    return _case_by_status(
        text, as_of, **{status: f"'{status}'" for status in statuses}
    )


def code_to_date(code: str) -> str:
    """Convert a valid ``yyyymmdd`` code to a date; null for any other number."""
    date_string = (
        f"concat_ws('-', {code} DIV 10000, {code} DIV 100 % 100, {code} % 100)"
    )
    return f"IF({code} BETWEEN {MIN_VALID_CODE} AND 99991231, try_cast({date_string} AS DATE), NULL)"


def epoch_day(epoch_ms: str) -> str:
    """Convert epoch milliseconds to UTC days since 1970, without overflow on extreme values."""
    return f"({epoch_ms} DIV {DAY_MS} - int({epoch_ms} % {DAY_MS} < 0))"


def utc_date(epoch_ms: str) -> str:
    """Convert epoch milliseconds to a UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(int(({epoch_ms} - pmod({epoch_ms}, {DAY_MS})) DIV {DAY_MS}))"


def midnight_ms(day: date) -> int:
    """Return the start of ``day`` in UTC as epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def _has_date_digits(text: str) -> str:
    return f"{text} RLIKE '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'"


def _status_conditions(text: str, as_of: date) -> dict[str, str]:
    """Return the SQL condition for each date status, in order of precedence."""
    return {
        "misshapen": f"NOT {has_date_format(text)}",
        "garbled": f"NOT {_has_date_digits(text)}",
        "too_old": f"{text} < '{FIRST_REPORT_DAY}'",
        "future": f"{text} > '{as_of + CLOCK_SKEW_TOLERANCE}'",
        "impossible": f"try_cast({text} AS DATE) IS NULL",
        "ok": "true",
    }


def _case_by_status(text: str, as_of: date, **results: str) -> str:
    branches = " ".join(
        f"WHEN {condition} THEN {results.get(status, 'NULL')}"
        for status, condition in _status_conditions(text, as_of).items()
    )
    return f"CASE {branches} END"
