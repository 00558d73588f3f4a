"""Profile the fields that occur in the payloads, at any nesting depth.

SQL cannot recurse within a row, so payloads are parsed and traversed in Python, which emits
partial counts per batch for Spark to aggregate.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from daychain.functions.payload import (
    DAYS_PATH,
    DEFAULT_LAYOUT,
    FORMAT_VERSION_KEY,
    Layout,
)
from daychain.schemas import BIGINT, INT, STRING, schema_of
from daychain.workers import add_package_to_worker_path

_CENSUS_SCHEMA = schema_of(
    version=INT, path=STRING, json_type=STRING, members=BIGINT, reports=BIGINT
)
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def field_census(reports: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Count field occurrences in parseable payloads by version, path and JSON type.

    Day keys and add-on ids are data rather than schema, so they appear as ``*``.
    """
    add_package_to_worker_path(reports.sparkSession)
    return (
        reports.select("id", "val")
        .distinct()
        .mapInArrow(partial(_count_fields, layout), _CENSUS_SCHEMA)
        .groupBy("version", "path", "json_type")
        .agg(F.expr("sum(members) AS members"), F.expr("sum(reports) AS reports"))
    )


def _count_fields(
    layout: Layout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        member_counts, report_counts = Counter(), Counter()
        for document in filter(
            None, map(_try_parse_payload, batch["val"].drop_null().to_pylist())
        ):
            version = int(document["version"])
            fields = [(version, *member) for member in _iter_members(document, layout)]
            member_counts.update(fields)
            report_counts.update(set(fields))
        rows = [
            (
                version,
                path.encode(errors="replace"),
                kind,
                n,
                report_counts[version, path, kind],
            )
            for (version, path, kind), n in member_counts.items()
        ]
        records = [dict(zip(_CENSUS_SCHEMA.names, row)) for row in rows]
        yield pa.RecordBatch.from_pylist(
            records, schema=to_arrow_schema(_CENSUS_SCHEMA)
        )


def _iter_members(document: dict, layout: Layout) -> Iterator[tuple[str, str]]:
    """Yield each object member's path and type. An explicit stack avoids the recursion limit."""
    stack = [(document, (), False)]
    while stack:
        node, path, is_addon_section = stack.pop()
        for key, value in node.items():
            is_dynamic_key = path == DAYS_PATH or (
                is_addon_section and key != FORMAT_VERSION_KEY
            )
            member_path = (*path, "*" if is_dynamic_key else key)
            yield "/".join(member_path), _JSON_TYPES[type(value)]
            if isinstance(value, dict):
                stack.append((value, member_path, key == layout.addons))


def _try_parse_payload(text: str) -> dict | None:
    """Parse a JSON object with unique keys and an integer version; return None for other input."""
    try:
        # NaN and Infinity are not valid JSON; parse_constant=int rejects them.
        document = json.loads(
            text, object_pairs_hook=_reject_duplicate_keys, parse_constant=int
        )
        version = str(document["version"])
        is_integer = (
            re.fullmatch("-?[0-9]+", version) and -(2**31) <= int(version) < 2**31
        )
    except (ValueError, TypeError, KeyError, RecursionError):
        return None
    return document if is_integer else None


def _reject_duplicate_keys(members: list[tuple]) -> dict:
    node = dict(members)
    if len(node) < len(members):
        raise ValueError("an object repeats a key")
    return node
