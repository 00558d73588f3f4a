"""Detect hot keys and salt them to distribute skewed data across tasks.

A cloned disk image or a fallback report id can put a third of a table under one key. Aggregations
tolerate this, as Spark partially aggregates before the shuffle. Joining an aggregate back to its
rows does not: adaptive execution only splits a skewed join if both sides come straight from a
shuffle.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_HOT_ROWS_SETTING = "spark.daychain.skew.minRows"
DEFAULT_MIN_HOT_ROWS = 500

_BUCKETS_PER_TASK = 16
_SALTS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """The skewed hash buckets of ``keys``, with the number of splits each one needs.

    There are at most two hot buckets per shuffle partition, regardless of table size.
    """

    keys: Sequence[str]
    buckets: int = 1
    rows_per_piece: int = 0
    pieces: Mapping[int, int] = field(default_factory=dict)

    @property
    def is_hot(self) -> str:
        """SQL predicate that is true when a row's key hashes to a hot bucket."""
        if not self.pieces:
            return "false"
        return f"{_bucket(self.keys, self.buckets)} IN ({', '.join(map(str, self.pieces))})"

    @property
    def piece_count(self) -> str:
        """SQL expression giving the number of splits for a row's key."""
        map_entries = ", ".join(
            f"{bucket}, {count}" for bucket, count in self.pieces.items()
        )
        return f"IF({self.is_hot}, map({map_entries})[{_bucket(self.keys, self.buckets)}], 1)"


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find hash buckets of ``keys`` with more than half the average rows per task, in one pass."""
    spark = df.sparkSession
    num_tasks = shuffle_tasks(spark)
    buckets = num_tasks * _BUCKETS_PER_TASK
    bucket_sizes = Counter(
        dict(df.groupBy(F.expr(_bucket(keys, buckets))).count().collect())
    )
    threshold = max(bucket_sizes.total() / (2 * num_tasks), _min_hot_rows(spark))
    rows_per_split = math.ceil(bucket_sizes.total() / (num_tasks * _SALTS_PER_TASK))
    hot_buckets = [
        (bucket, size)
        for bucket, size in bucket_sizes.most_common()
        if size > threshold
    ]
    split_counts = {
        bucket: math.ceil(size / rows_per_split) for bucket, size in hot_buckets
    }
    return HotKeys(keys, buckets, rows_per_split, split_counts)


def join_per_key(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str] | HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting the hot keys.

    ``how`` is ``inner`` or any left join type. Pass :class:`HotKeys` instead of column names if
    skew is cheaper to measure upstream of ``df``. The salt is a hash of the whole row, so it is
    deterministic across task retries. Identical rows get the same salt, so deduplicate first.
    """
    hot_keys = keys if isinstance(keys, HotKeys) else find_hot_keys(df, keys)
    if not hot_keys.pieces:
        return df.join(lookup_df, list(hot_keys.keys), how)
    salted = df.selectExpr(
        "*", f"int(pmod(xxhash64(*), {hot_keys.piece_count})) AS _salt"
    )
    replicated = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {hot_keys.piece_count} - 1)) AS _salt"
    )
    return salted.join(replicated, [*hot_keys.keys, "_salt"], how).drop("_salt")


def _bucket(keys: Sequence[str], buckets: int) -> str:
    return f"int(pmod(xxhash64({', '.join(keys)}), {buckets}))"


def _min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
