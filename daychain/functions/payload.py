"""Payload field paths and the table columns derived from them.

The expressions read the ``doc`` and ``payload_version`` columns added by
:func:`daychain.operators.parsing.parse_reports`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from daychain.functions.json_values import ANY_OBJECT, parse_strict_int, get_json_field
from daychain.functions.quoting import identifier

# Mappings from table column to source payload field.
APP_FIELDS = {
    "app_version": "version",
    "channel": "updateChannel",
    "os": "os",
    "xpcomabi": "xpcomabi",
    "platform_build_id": "platformBuildID",
    "app_build_id": "appBuildID",
}
HARDWARE_FIELDS = {"cpus": "cpuCount", "memory_in_mb": "memoryMB"}
TIMING_FIELDS = {
    "start_day": "startDay",
    "active_ticks": "activeTicks",
    "total_time": "totalTime",
    "main": "main",
    "first_paint": "firstPaint",
    "session_restored": "sessionRestored",
}

# Default values for missing or empty fields.
UNKNOWN_TEXT = "UA"
UNKNOWN_HARDWARE = 0
UNKNOWN_TIMING = -1

APP_SECTION = "geckoAppInfo"
FORMAT_VERSION_KEY = "_v"
LAST_PATH = ("data", "last")
DAYS_PATH = ("data", "days")
MOBILE_PATH = ("environments", "current")


@dataclass(frozen=True)
class Layout:
    """Payload section names, each prefixed with the vendor's ``namespace``."""

    namespace: str = "org.example"

    @property
    def addons(self) -> str:
        return f"{self.namespace}.addons.active"

    @property
    def system(self) -> str:
        return f"{self.namespace}.sysinfo.sysinfo"

    @property
    def current_session(self) -> str:
        return f"{self.namespace}.appSessions.current"

    @property
    def day_sessions(self) -> str:
        return f"{self.namespace}.appSessions.previous"

    @property
    def day_searches(self) -> str:
        return f"{self.namespace}.searches.counts"


DEFAULT_LAYOUT = Layout()


def payload_fields(layout: Layout) -> dict[str, str]:
    """Return an expression for each payload field, with a common schema for versions 2 and 3.

    ``last_ping``, ``this_ping``, ``country``, ``architecture``
        The raw string; null if missing.
    ``has_last``, ``has_app``
        Whether the latest measurements object and the app section, respectively, are present.
    ``app``
        The app section as a struct of strings; null if missing.
    ``addon_section``, ``addon_attributes``
        Maps from add-on id to an empty struct and to the add-on's attributes, respectively; null if
        the section is missing. An add-on that is not an object maps to null.
    ``hardware``, ``timings``
        The integer fields in column order; invalid numbers are null.
    ``days``
        ``(key, is_object, active)`` for every day; null if the days section is missing.
    """
    app_paths = {2: [APP_SECTION], 3: [*MOBILE_PATH, APP_SECTION]}
    app_type = (
        f"struct<{', '.join(f'{field}: string' for field in APP_FIELDS.values())}>"
    )
    hardware = [
        _get_environment_field([layout.system, field])
        for field in HARDWARE_FIELDS.values()
    ]
    timings = [
        _get_versioned_field({2: [*LAST_PATH, layout.current_session, field]})
        for field in TIMING_FIELDS.values()
    ]
    return {
        "last_ping": get_json_field("doc", ["lastPingDate"], "string"),
        "this_ping": get_json_field("doc", ["thisPingDate"], "string"),
        "country": get_json_field("doc", ["geoCountry"], "string"),
        "architecture": _get_environment_field(
            [layout.system, "architecture"], "string"
        ),
        "has_last": f"{get_json_field('doc', LAST_PATH, ANY_OBJECT)} IS NOT NULL",
        "has_app": f"{_get_versioned_field(app_paths, ANY_OBJECT)} IS NOT NULL",
        "app": _get_versioned_field(app_paths, app_type),
        "addon_section": _addons(layout, ANY_OBJECT),
        "addon_attributes": _addons(layout, "map<string, string>"),
        "hardware": _parse_int_array(hardware, UNKNOWN_HARDWARE),
        "timings": _parse_int_array(timings, UNKNOWN_TIMING),
        "days": f"""transform({day_entries(layout, ANY_OBJECT)}, day -> named_struct(
            'key', day.key,
            'is_object', day.value IS NOT NULL,
            'active', {is_active("day", layout)}))""",
    }


def day_entries(
    layout: Layout, session_value_type: str = "variant", others: Sequence[str] = ()
) -> str:
    """Return the days as an array of map entries for :func:`get_session` and :func:`is_active`.

    Each day also includes the fields named in ``others``, as variants.
    """
    fields = [f"{identifier(layout.day_sessions)}: map<string, {session_value_type}>"]
    fields += [f"{identifier(name)}: variant" for name in others]
    day_type = f"struct<{', '.join(fields)}>"
    return (
        f"map_entries({get_json_field('doc', DAYS_PATH, f'map<string, {day_type}>')})"
    )


def get_session(entry: str, layout: Layout) -> str:
    """Return a day entry's session object as a map; null if it is missing."""
    return f"{entry}.value.{identifier(layout.day_sessions)}"


def is_active(entry: str, layout: Layout) -> str:
    """Check whether a day entry has a non-empty session object. Never null."""
    return f"coalesce(size({get_session(entry, layout)}) > 0, false)"


def app_columns(names: Sequence[str]) -> dict[str, str]:
    """Extract the requested columns from the ``app`` field."""
    return {name: _text_or_unknown(f"app.{APP_FIELDS[name]}") for name in names}


def system_columns() -> dict[str, str]:
    """Extract ``cpus``, ``memory_in_mb`` and ``arch`` from ``hardware`` and ``architecture``."""
    hardware_cols = {
        name: f"hardware[{index}]" for index, name in enumerate(HARDWARE_FIELDS)
    }
    return {**hardware_cols, "arch": _text_or_unknown("architecture")}


def timing_columns() -> dict[str, str]:
    """Extract the current session's timing columns from the ``timings`` field."""
    return {name: f"timings[{index}]" for index, name in enumerate(TIMING_FIELDS)}


def addon_list() -> str:
    """Convert ``addon_attributes`` to an array sorted by id, storing each id under ``name``."""
    return """transform(
        array_sort(
            map_entries(addon_attributes),
            (a, b) -> CASE WHEN a.key < b.key THEN -1 WHEN a.key > b.key THEN 1 ELSE 0 END),
        addon -> map_concat(
            map('name', addon.key),
            map_filter(addon.value, (attribute, text) -> attribute != 'name')))"""


def _get_versioned_field(
    paths: dict[int, Sequence[str]], as_type: str = "variant"
) -> str:
    branches = " ".join(
        f"WHEN {version} THEN {get_json_field('doc', path, as_type)}"
        for version, path in paths.items()
    )
    return f"CASE payload_version {branches} END"


def _get_environment_field(keys: Sequence[str], as_type: str = "variant") -> str:
    return _get_versioned_field(
        {2: [*LAST_PATH, *keys], 3: [*MOBILE_PATH, *keys]}, as_type
    )


def _addons(layout: Layout, addon_type: str) -> str:
    section = _get_environment_field([layout.addons], f"map<string, {addon_type}>")
    return f"map_filter({section}, (key, addon) -> key != '{FORMAT_VERSION_KEY}')"


def _parse_int_array(values: Sequence[str], default: int) -> str:
    return f"transform(array({', '.join(values)}), sent -> {parse_strict_int('sent', default)})"


def _text_or_unknown(text: str) -> str:
    return f"IF({text} != '', {text}, '{UNKNOWN_TEXT}')"
