"""Payload validation rules for each extraction job.

The jobs read different fields, so one may accept a report that another rejects.
"""

from dataclasses import dataclass

from daychain.functions.dates import Lookback, has_date_format, is_non_numeric_date


@dataclass(frozen=True)
class ValidationProfile:
    """A job's validation rule: ``valid`` is a non-null predicate over the fields in ``parts``."""

    name: str
    parts: tuple[str, ...]
    valid: str
    skips_other_versions: bool = True

    def is_error(self, valid: str = "valid") -> str:
        """Check whether a report is invalid, excluding payload versions that the job skips."""
        if self.skips_other_versions:
            return f"(NOT {valid} AND coalesce(payload_version, 2) = 2)"
        return f"(NOT {valid})"

    def counter_names(self, valid: str = "valid") -> str:
        """Return the counters a report increments: its version counter, ``errors``, or both."""
        error_counter = f"IF({self.is_error(valid)}, 'errors', NULL)"
        return f"array_compact(array(concat('v', payload_version), {error_counter}))"


def _has_null(values: str) -> str:
    return f"exists({values}, item -> item IS NULL)"


_HAS_NON_NUMERIC_PING_DATE = (
    f"({is_non_numeric_date('last_ping')} OR {is_non_numeric_date('this_ping')})"
)
_HAS_HISTORY = "payload_version <=> 2 AND has_last AND days IS NOT NULL"

# The warehouse's rejection reason for a payload; null if the payload is valid.
WIDE_REJECTION_REASON = f"""CASE
    WHEN val IS NULL OR val = '' THEN 'empty'
    WHEN payload_version IS NULL THEN 'unreadable'
    WHEN payload_version NOT IN (2, 3) THEN 'version'
    WHEN addon_section IS NULL THEN 'no_addons'
    WHEN {_has_null("map_values(addon_section)")} THEN 'bad_addon'
    WHEN {_HAS_NON_NUMERIC_PING_DATE} THEN 'bad_ping'
    WHEN {_has_null("hardware")} THEN 'bad_number'
END"""

WIDE = ValidationProfile(
    name="wide",
    parts=("last_ping", "this_ping", "addon_section", "hardware"),
    valid=f"({WIDE_REJECTION_REASON} IS NULL)",
    skips_other_versions=False,
)

DEDUP = ValidationProfile(
    name="dedup",
    parts=("last_ping", "this_ping", "has_last", "days"),
    valid=f"""({_HAS_HISTORY} AND NOT {_HAS_NON_NUMERIC_PING_DATE} AND NOT exists(days, day ->
        {is_non_numeric_date("day.key")} OR (NOT day.is_object AND {has_date_format("day.key")})))""",
)

LINEAGE = ValidationProfile(
    name="lineage",
    parts=(*DEDUP.parts, "has_app"),
    valid=f"(has_app AND {DEDUP.valid})",
)

DAY = ValidationProfile(
    name="day",
    parts=("has_last", "days", "has_app", "timings"),
    valid=f"""({_HAS_HISTORY}
        AND forall(days, day -> day.is_object)
        AND (NOT exists(days, day -> day.active)
             OR (has_app AND NOT {_has_null("timings")})))""",
)

PROFILES = (WIDE, DEDUP, LINEAGE, DAY)

NOT_COMPARABLE_REASONS = ("no_anchor", "no_active_day")


def cleanup_rejection_reasons(lookback: Lookback) -> dict[ValidationProfile, str]:
    """Return each cleanup job's first matching rejection reason for a report; null if none match.

    Reports excluded for a reason in ``NOT_COMPARABLE_REASONS`` are still valid.
    """
    payload_checks = {
        "empty": "val IS NULL OR val = ''",
        "unreadable": "payload_version IS NULL",
        "version": "payload_version != 2",
        "no_last": "NOT has_last",
        "no_days": "days IS NULL",
    }
    anchor_checks = {
        "bad_day_key": _any_day(is_non_numeric_date("day.key")),
        "bad_day": _any_day(f"NOT day.is_object AND {has_date_format('day.key')}"),
        "no_anchor": "NOT "
        + _any_day(f"day.active AND {lookback.contains('day.key')}"),
    }
    checks_by_profile = {
        DEDUP: {
            **payload_checks,
            "bad_ping": _HAS_NON_NUMERIC_PING_DATE,
            **anchor_checks,
        },
        LINEAGE: {
            **payload_checks,
            "bad_ping": _HAS_NON_NUMERIC_PING_DATE,
            "no_app": "NOT has_app",
            **anchor_checks,
        },
        DAY: {
            **payload_checks,
            "bad_day": _any_day("NOT day.is_object"),
            "no_active_day": "NOT " + _any_day("day.active"),
            "no_app": "NOT has_app",
            "bad_timing": _has_null("timings"),
        },
    }
    return {
        profile: _first_matching_reason(checks)
        for profile, checks in checks_by_profile.items()
    }


def _any_day(condition: str) -> str:
    return f"exists(days, day -> {condition})"


def _first_matching_reason(checks: dict[str, str]) -> str:
    branches = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in checks.items()
    )
    return f"CASE {branches} END"
