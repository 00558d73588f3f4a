"""Prefilter the large side of a selective join before it is shuffled.

Follow the filter with an inner or outer join. Spark would push a semi or anti join below it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The bitmap has 2 ** 26 bits, stored as at most 2 ** 20 (word index, bits) rows.
_BITMAP_WORDS = 2**20


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows matching ``keys_df``, plus false positives. Key names and types must match."""
    return split_by_keys(df, keys_df)[0]


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys_df`` and rows that definitely do not.

    Only a bitmap of key hashes is broadcast, so its size is bounded for any number of keys. Beyond
    roughly ten million keys false positives become increasingly common; the join handles them.
    """
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {_BITMAP_WORDS}) AS _word"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = keys_df.groupBy(F.expr(word_index)).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    probed = df.selectExpr("*", word_index).join(F.broadcast(bitmap), "_word", "left")
    is_set = f"(_bits & {bit_mask}) != 0"
    candidates = probed.filter(is_set)
    unmatched = probed.filter(f"({is_set}) IS NOT TRUE")
    return candidates.select(df.columns), unmatched.select(df.columns)
