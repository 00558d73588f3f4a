"""Views of the upload store, where a later cell overwrites an earlier one with the same id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daychain.operators.ordered import number_in_groups


def cells_between(
    cells: DataFrame, min_ms: int | None, max_ms: int | None
) -> DataFrame:
    """Filter cells to ``min_ms <= ts_ms < max_ms``; a bound of ``None`` is not applied."""
    if min_ms is not None:
        cells = cells.filter(f"ts_ms >= {min_ms:d}L")
    if max_ms is not None:
        cells = cells.filter(f"ts_ms < {max_ms:d}L")
    return cells


def newest_cells(
    cells: DataFrame,
    min_ms: int | None = None,
    max_ms: int | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return each id's latest cell with ``min_ms <= ts_ms < max_ms``, even if it is malformed.

    ``per`` lists additional columns to group by alongside the id.
    """
    grouped = cells_between(cells, min_ms, max_ms).groupBy(*per, "id")
    return grouped.agg(
        F.expr("max(ts_ms) AS ts_ms"), F.expr("max_by(val, ts_ms) AS val")
    )


def overwrite_history(cells: DataFrame) -> DataFrame:
    """Return each upload's revision, when it was overwritten, and whether its payload is unchanged.

    Payloads are compared by SHA-256 hash to avoid shuffling them.
    """
    digests = cells.selectExpr("id", "ts_ms", "unhex(sha2(val, 256)) AS digest")
    uploads = number_in_groups(
        digests, ["id"], ["ts_ms"], previous=["digest"], following=["ts_ms"]
    )
    return uploads.selectExpr(
        "id",
        "ts_ms",
        "position AS revision",
        "next_ts_ms AS until_ms",
        "position > 1 AND digest <=> previous_digest AS unchanged",
    )
