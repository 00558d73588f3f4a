"""Select rows per group using caller-defined grouping keys and selection rules."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from daychain.functions.ordering import rank
from daychain.operators.ordered import number_in_groups
from daychain.operators.skew import find_hot_keys
from daychain.workers import add_package_to_worker_path, limit_arrow_batch_size

Record = dict[str, Any]
Rule = Callable[[Iterator[Record]], Iterable[Record]]

FAN_IN = 8

_RECORDS_PER_BATCH = 5_000
# Rows use several times more memory once converted to Python objects.
_SLICE_BYTES = 512 * 1024
_SALT = "_salt"


def best_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    size_as: str | None = None,
) -> DataFrame:
    """Return the first row of each group by ``order``, with the group size in column ``size_as``.

    Partial aggregation emits one row per group from each task, so groups can be of any size.
    """
    aggregated = rows.groupBy(*keys).agg(
        F.expr(f"min_by(struct(*), {rank(order)}) AS _best"),
        F.expr("count(*) AS _size"),
    )
    return aggregated.selectExpr(
        "_best.*", *([f"_size AS {size_as}"] if size_as else [])
    )


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    limit: int,
    *,
    position_as: str,
) -> DataFrame:
    """Return the first ``limit`` rows per group by ``order``, numbered from 1 in ``position_as``.

    Groups can be of any size because Spark applies the limit before the shuffle. It skips this for
    very high limits, in which case hot groups are sorted in splits. Input rows must be distinct.
    """
    if limit < 1:
        raise ValueError(f"at least one row per group must be kept, not {limit}")
    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        top_rows = number_in_groups(rows, keys, order).where(f"position <= {limit}")
        return top_rows.selectExpr(*rows.columns, f"int(position) AS {position_as}")
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    numbered = rows.selectExpr("*", f"row_number() OVER ({window}) AS {position_as}")
    return numbered.where(f"{position_as} <= {limit}")


def select_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rule: Rule,
    *,
    one_per: Sequence[str] | None,
    added: Iterable[StructField] = (),
    combinable: bool = False,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Select any number of rows from each group using a Python ``rule``.

    The rule receives a group's rows in ``order``, as an iterator of dicts, and yields those to
    keep, with values for any ``added`` columns. Rows are streamed in slices of bounded byte size
    rather than loaded a whole group at a time.

    Each group is processed by one task, so its size must be bounded. Set ``one_per`` to
    low-cardinality columns, such as a date, to pass the rule only the first row per value; the rest
    are dropped before the shuffle. Pass ``None`` if the groups are already bounded or the rule is
    combinable.

    A rule is ``combinable`` if applying it to any subsets of a group first does not change the
    result. Each task then pre-filters its own rows, like a map-side combine. Hot groups are also
    salted into buckets and tree-reduced, with ``fan_in`` times fewer buckets at each level. No call
    of the rule then receives more than one task's share of a group or the output of ``fan_in`` calls.
    """
    if fan_in < 2:
        raise ValueError(f"each level must combine at least two pieces, not {fan_in}")
    if one_per is not None:
        rows = best_per_group(rows, [*keys, *one_per], order)
    add_package_to_worker_path(rows.sparkSession)
    limit_arrow_batch_size(rows.sparkSession)
    run_rule = partial(
        _apply_rule_per_partition,
        order=order,
        rule=rule,
        schema=StructType([*rows.schema, *added]),
    )
    if not combinable:
        return run_rule(rows.repartition(*keys), keys)

    hot_keys = find_hot_keys(rows, keys)
    prefiltered = run_rule(rows.where(f"NOT ({hot_keys.is_hot})"), keys)
    if hot_keys.pieces:
        hot_rows = run_rule(rows.where(hot_keys.is_hot), keys)
        salted_keys = [*keys, _SALT]
        merge_factor = 1
        while merge_factor < max(hot_keys.pieces.values()):
            # Serialize to JSON first because Spark cannot hash map columns.
            salt = f"pmod(xxhash64(to_json(struct(*))), ceil({hot_keys.piece_count} / {merge_factor}))"
            salted_rows = hot_rows.selectExpr("*", f"{salt} AS {_SALT}").repartition(
                *salted_keys
            )
            hot_rows = run_rule(salted_rows, salted_keys)
            merge_factor = merge_factor * fan_in
        prefiltered = prefiltered.union(hot_rows)
    return run_rule(prefiltered.repartition(*keys), keys)


def _apply_rule_per_partition(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rule: Rule,
    schema: StructType,
) -> DataFrame:
    """Apply ``rule`` to each group's rows within each partition."""
    arrow_schema = to_arrow_schema(schema)

    def drop_salt(group: Iterator[Record]) -> Iterator[Record]:
        for record in group:
            record.pop(_SALT, None)
            yield record

    def apply_rule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices_read = 0

        def iter_records() -> Iterator[Record]:
            nonlocal slices_read
            for batch_slice in _slice_batches(batches):
                slices_read += 1
                yield from batch_slice.to_pylist()

        groups = groupby(iter_records(), key=itemgetter(*keys))
        selected = (record for _, group in groups for record in rule(drop_salt(group)))
        # Flush the output after each input slice to bound memory usage.
        for _, slice_output in groupby(selected, key=lambda _: slices_read):
            while batch := list(islice(slice_output, _RECORDS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(batch, schema=arrow_schema)

    return rows.sortWithinPartitions(*keys, *map(F.expr, order)).mapInArrow(
        apply_rule, schema
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices of about ``_SLICE_BYTES``, each with at least one row."""
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * _SLICE_BYTES // max(batch.nbytes, 1))
        yield from (
            batch.slice(start, rows_per_slice)
            for start in range(0, batch.num_rows, rows_per_slice)
        )
