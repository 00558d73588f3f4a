"""Hash expressions for identifying copies of the same history.

Days are hashed as canonical JSON, which is how Spark serialises a variant: sorted keys, no spaces
and minimal escaping. Equal content therefore has equal hashes regardless of client formatting.
The expressions read the ``doc`` column and the ``days`` payload field.
"""

from collections.abc import Sequence

from daychain.functions.dates import Lookback
from daychain.functions.json_values import parse_strict_int, get_json_field
from daychain.functions.payload import (
    DAYS_PATH,
    FORMAT_VERSION_KEY,
    Layout,
    day_entries,
    is_active,
    get_session,
)
from daychain.functions.quoting import identifier

# A chain is the anchor day's SHA-1 followed by one CRC-32 per subsequent day, hex-encoded.
ANCHOR_DIGITS = 40
TOKEN_DIGITS = 8

DAY_KEY_LENGTH = len("yyyy-mm-dd")

# Maps each session table column to its source array in the session object.
SESSION_FIELDS = {
    "main_ms": "main",
    "total_seconds": "cleanTotalTime",
    "active_ticks": "cleanActiveTicks",
}

_DAY_OBJECTS = get_json_field("doc", DAYS_PATH, "map<string, variant>")


def window_days(lookback: Lookback) -> str:
    """Return the keys of the active days within ``lookback``, in ascending order."""
    days_in_window = f"filter(days, day -> {_is_window_day('day', lookback)})"
    return f"sort_array(transform({days_in_window}, day -> day.key))"


def window_day_texts(lookback: Lookback) -> str:
    """Serialise each active day in the window as its key plus its full JSON, in ascending order."""
    text = f"IF({_is_window_day('day', lookback)}, concat(day.key, to_json(content)), NULL)"
    texts = f"zip_with(days, map_values({_DAY_OBJECTS}), (day, content) -> {text})"
    return f"sort_array(array_compact({texts}))"


def anchor_hash(day_key: str) -> str:
    """Compute the SHA-1 of a day's key and full JSON object; null if the day is missing."""
    return (
        f"sha1(concat({day_key}, to_json(try_element_at({_DAY_OBJECTS}, {day_key}))))"
    )


def history_chain(day_texts: str) -> str:
    """Hash :func:`window_day_texts` into a chain; an older copy is a prefix of a newer one."""
    token = f"lpad(lower(hex(crc32(text))), {TOKEN_DIGITS}, '0')"
    hash_lambda = f"(text, position) -> IF(position = 0, sha1(text), {token})"
    return f"array_join(transform({day_texts}, {hash_lambda}), '')"


def active_days(layout: Layout, *fields: str) -> str:
    """Return one struct per active day, regardless of its key, with the requested ``fields``.

    ``day_key``
        The raw key sent by the client.
    ``checksum``
        The day's fingerprint: a 128-bit hash of its key and session object. Other data, such as
        searches, is excluded because it can still change after the sessions have ended.
    ``sessions``
        The number of sessions.
    ``seconds``
        The total duration of the sessions that ended cleanly.
    ``session_list``
        One struct per session with the ``SESSION_FIELDS``; non-integer values are null.
    """
    entries = f"filter({day_entries(layout)}, day -> {is_active('day', layout)})"
    return _to_day_structs(entries, layout, fields)


def dated_days(layout: Layout, lookback: Lookback, *fields: str) -> str:
    """Return one struct per day within ``lookback``, including inactive days.

    Supports the fields of :func:`active_days`, plus the following.

    ``crashes``
        The number of crashes.
    ``searches``
        ``(origin, count)`` for each search origin, or null.
    """
    entries = day_entries(layout, others=["crashes", layout.day_searches])
    return _to_day_structs(
        f"filter({entries}, day -> {lookback.contains('day.key')})", layout, fields
    )


def _to_day_structs(entries: str, layout: Layout, fields: Sequence[str]) -> str:
    session = get_session("day", layout)

    def get_int_array(name: str) -> str:
        return f"transform({_get_array_field(session, name)}, sent -> {parse_strict_int('sent')})"

    durations = get_int_array("cleanTotalTime")
    session_arrays = ", ".join(map(get_int_array, SESSION_FIELDS.values()))
    session_type = ", ".join(f"{column}: int" for column in SESSION_FIELDS)
    searches = (
        f"try_cast(day.value.{identifier(layout.day_searches)} AS map<string, variant>)"
    )
    field_exprs = {
        "day_key": "day.key",
        "checksum": f"md5(concat(day.key, to_json({session})))",
        "sessions": f"size({_get_array_field(session, 'main')})",
        "seconds": f"aggregate({durations}, 0L, (total, length) -> total + greatest(length, 0))",
        "session_list": f"CAST(arrays_zip({session_arrays}) AS array<struct<{session_type}>>)",
        "crashes": f"greatest({parse_strict_int('day.value.crashes')}, 0)",
        "searches": f"""transform(
            filter(map_entries({searches}), entry -> entry.key != '{FORMAT_VERSION_KEY}'),
            entry -> named_struct('origin', entry.key, 'count', {parse_strict_int("entry.value")}))""",
    }
    struct_args = ", ".join(f"'{field}', {field_exprs[field]}" for field in fields)
    return f"transform({entries}, day -> named_struct({struct_args}))"


def _is_window_day(day: str, lookback: Lookback) -> str:
    return f"{day}.active AND {lookback.contains(f'{day}.key')}"


def _get_array_field(session: str, name: str) -> str:
    return f"coalesce(try_cast(try_element_at({session}, '{name}') AS array<variant>), array())"
