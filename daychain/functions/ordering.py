"""Sort keys that rank the preferred row first.

An ordering is a sequence of ascending expressions, which :func:`rank` combines into one sort key.
The top row per group is then a plain ``min``, which Spark partially aggregates before the shuffle.
"""

from collections.abc import Sequence

_MAX_BIGINT = 2**63 - 1


def largest_first(number: str) -> str:
    """Build a key that sorts integers in descending order, with nulls last."""
    return f"coalesce(~bigint({number}), {_MAX_BIGINT})"


def greatest_text_first(text: str) -> str:
    """Build a key that sorts strings in descending code point order, with nulls last.

    Every byte is inverted. The ``G`` terminator sorts after all hex digits, so a string sorts after
    any longer string that starts with it.
    """
    inverted = f"translate(hex({text}), '0123456789ABCDEF', 'FEDCBA9876543210')"
    return f"coalesce(concat({inverted}, 'G'), 'H')"


def nulls_last(value: str) -> str:
    """Build a key that sorts values in ascending order, with nulls last."""
    return f"struct({value} IS NULL, {value})"


def random_sort_key(seed: int, *columns: str) -> str:
    """Build a pseudorandom sort key that depends only on ``seed`` and ``columns``.

    Unlike ``rand()``, it is deterministic across task retries and changes in file layout.
    """
    return f"xxhash64({seed}L, {', '.join(columns)})"


def uniform_draw(seed: int, *columns: str) -> str:
    """Return a deterministic pseudorandom number in ``[0, 1)`` for each value of ``columns``."""
    return f"(shiftrightunsigned({random_sort_key(seed, *columns)}, 11) / {2**53}D)"


def rank(order: Sequence[str], *extra_cols: str) -> str:
    """Build a struct that sorts by ``order``, then by ``extra_cols``, which keep their names."""
    sort_fields = [
        f"{expression} AS place_{index}" for index, expression in enumerate(order)
    ]
    return f"struct({', '.join([*sort_fields, *extra_cols])})"
