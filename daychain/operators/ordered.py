"""Skew-tolerant row numbers, lag/lead values and running totals within ordered groups.

A window function sorts each group in a single task. Here, hot groups are range-partitioned at
sampled split points and each split is sorted separately. A split then only needs its row offset
and the adjacent rows, which come from a boundary table with one row per split.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daychain.functions.ordering import rank
from daychain.operators.skew import HotKeys, find_hot_keys

_SAMPLES_PER_SPLIT = 32
_COMBINERS = {"sum": "+", "bit_xor": "^"}


def number_in_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate rows and add their 1-based ``position`` in the group and its ``group_size``.

    Each column in ``previous`` adds a lag column ``previous_<name>``, and each in ``following``
    adds a lead column ``next_<name>``; these are null at the group boundaries.
    ``order`` must uniquely order the distinct rows of a group.
    """
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys.pieces:
        return _add_window_columns(df.distinct(), keys, order, previous, following)

    split_df = _assign_splits(
        df.distinct(), _compute_split_points(df, hot_keys, order), hot_keys, order
    )
    boundaries = _split_boundaries(
        split_df.filter(hot_keys.is_hot), keys, order, [*previous, *following]
    )
    join_condition = F.expr(f"_group = {rank(keys)} AND _group_piece = _piece")
    return (
        _add_window_columns(split_df, [*keys, "_piece"], order, previous, following)
        .join(F.broadcast(boundaries), join_condition, "left")
        .selectExpr(
            *df.columns,
            "position + coalesce(_rows_before, 0) AS position",
            "coalesce(_rows_in_all, group_size) AS group_size",
            *(
                f"IF(position = 1, _before.{name}, previous_{name}) AS previous_{name}"
                for name in previous
            ),
            *(
                f"IF(position = group_size, _after.{name}, next_{name}) AS next_{name}"
                for name in following
            ),
        )
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    block: str,
    order: Sequence[str],
    **totals: tuple[str, str],
) -> DataFrame:
    """Add an inclusive running total and a group total (``total_<name>``) for each of ``totals``.

    Each total pairs ``sum`` or ``bit_xor`` with a non-null expression. ``block`` must be an
    expression that is non-decreasing along ``order``, such as the leading bits of a number. Rows
    are sorted only within blocks; totals are carried across blocks using one row per block.
    """
    blocked = df.selectExpr(
        "*", f"struct({rank(keys)} AS key, {block} AS place) AS _block"
    )
    block_window = f"PARTITION BY _block ORDER BY {', '.join(order)} ROWS BETWEEN UNBOUNDED PRECEDING"
    group_window = (
        "PARTITION BY _block.key ORDER BY _block.place ROWS BETWEEN UNBOUNDED PRECEDING"
    )
    block_aggs = []
    local_exprs = []
    offset_exprs = []
    output_exprs = []
    for name, (agg, expr) in totals.items():
        block_aggs.append(F.expr(f"{agg}({expr}) AS {name}"))
        local_exprs.append(
            f"{agg}({expr}) OVER ({block_window} AND CURRENT ROW) AS _here_{name}"
        )
        local_exprs.append(
            f"{agg}({expr}) OVER ({block_window} AND UNBOUNDED FOLLOWING) AS _own_{name}"
        )
        offset_exprs.append(
            f"{agg}({name}) OVER ({group_window} AND 1 PRECEDING) AS _before_{name}"
        )
        offset_exprs.append(
            f"{agg}({name}) OVER ({group_window} AND UNBOUNDED FOLLOWING) AS _all_{name}"
        )
        output_exprs.append(
            f"_here_{name} {_COMBINERS[agg]} coalesce(_before_{name}, 0) AS {name}"
        )
        output_exprs.append(f"coalesce(_all_{name}, _own_{name}) AS total_{name}")
    block_count = f"count(*) OVER ({group_window} AND UNBOUNDED FOLLOWING) AS _blocks"
    offsets = (
        blocked.groupBy("_block")
        .agg(*block_aggs)
        .selectExpr("_block", block_count, *offset_exprs)
    )
    joined = blocked.selectExpr("*", *local_exprs).join(
        offsets.filter("_blocks > 1"), "_block", "left"
    )
    return joined.selectExpr(*df.columns, *output_exprs)


def _add_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    previous: Sequence[str],
    following: Sequence[str],
) -> DataFrame:
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    unbounded_window = (
        f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return df.selectExpr(
        "*",
        f"bigint(row_number() OVER ({window})) AS position",
        f"count(*) OVER ({unbounded_window}) AS group_size",
        *(f"lag({name}) OVER ({window}) AS previous_{name}" for name in previous),
        *(f"lead({name}) OVER ({window}) AS next_{name}" for name in following),
    )


def _compute_split_points(
    df: DataFrame, hot_keys: HotKeys, order: Sequence[str]
) -> DataFrame:
    """Sample sorted split points per hot group, materialized so all consumers see the same values.

    There are about four per shuffle partition in total, regardless of table size.
    """
    fraction = min(1.0, _SAMPLES_PER_SPLIT / hot_keys.rows_per_piece)
    stride = min(_SAMPLES_PER_SPLIT, hot_keys.rows_per_piece)
    split_points = (
        df.filter(hot_keys.is_hot)
        .sample(fraction, seed=0)
        .selectExpr(f"{rank(hot_keys.keys)} AS _group", f"{rank(order)} AS place")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY _group ORDER BY place) AS position"
        )
        .filter(f"position % {stride} = 0")
        .groupBy("_group")
        .agg(F.expr("sort_array(collect_list(place)) AS _cuts"))
    )
    return df.sparkSession.createDataFrame(split_points.toArrow(), split_points.schema)


def _assign_splits(
    df: DataFrame, split_points: DataFrame, hot_keys: HotKeys, order: Sequence[str]
) -> DataFrame:
    """Add ``_piece``, the number of split points at or before the row; null for unsplit groups.

    The binary search is unrolled. A lambda would break whole-stage code generation after the
    join, and the array of split points would be copied into every row.

    The result goes through a generator to block predicate pushdown. Spark would otherwise inline
    all steps into a downstream filter as one expression, which triples in size with each step.
    """
    split_df = df.join(
        F.broadcast(split_points), F.expr(f"_group = {rank(hot_keys.keys)}"), "left"
    )
    split_df = split_df.selectExpr(
        "*", f"{rank(order)} AS _place", "nvl2(_cuts, 0, NULL) AS _piece"
    )
    for power in reversed(range(max(hot_keys.pieces.values()).bit_length() + 1)):
        step = 2**power
        next_index = (
            f"IF(get(_cuts, _piece + {step - 1}) <= _place, _piece + {step}, _piece)"
        )
        split_df = split_df.withColumn("_piece", F.expr(next_index))
    return split_df.drop("_group", "_cuts", "_place").withColumn(
        "_piece", F.expr("explode(array(_piece))")
    )


def _split_boundaries(
    split_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return each split's row offset, its group's size, and the rows just before and after it."""
    sortable_row = rank(order, *dict.fromkeys(columns))
    window = "OVER (PARTITION BY _group ORDER BY _piece)"
    return (
        split_df.filter("_piece IS NOT NULL")
        .groupBy(F.expr(f"{rank(keys)} AS _group"), "_piece")
        .agg(
            F.expr("count(*) AS size"),
            F.expr(f"min({sortable_row}) AS first_row"),
            F.expr(f"max({sortable_row}) AS last_row"),
        )
        .selectExpr(
            "_group",
            "_piece AS _group_piece",
            f"sum(size) {window} - size AS _rows_before",
            "sum(size) OVER (PARTITION BY _group) AS _rows_in_all",
            f"lag(last_row) {window} AS _before",
            f"lead(first_row) {window} AS _after",
        )
    )
