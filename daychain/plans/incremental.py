"""Maintain results incrementally from new batches, without reprocessing earlier input.

The caller assigns increasing batch numbers. Merging the latest batch is idempotent, so an
interrupted merge can be retried. ``read`` reports how the latest batch affected each row.
"""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daychain import schemas
from daychain.operators.groups import best_per_group
from daychain.operators.lineage import (
    COMPLETENESS,
    all_heads,
    head_records,
    lineage_candidates,
)
from daychain.operators.orphans import BEST_FIRST, RANK, RANKED_BY, report_outcomes
from daychain.operators.snapshots import newest_cells
from daychain.plans.keyed_table import KeyedTable
from daychain.schemas import BIGINT, STRING, schema_of
from daychain.sources.scratch import cached


class Snapshot:
    """Maintain the latest payload for each report id."""

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType([*schemas.CELLS, *schema_of(previous_ts_ms=BIGINT)])
        self._table = KeyedTable(spark, path, schema, ["id"])

    def merge(self, batch: int, cells: DataFrame) -> None:
        """Upsert ``cells`` by id, updating existing rows only when the timestamp is newer."""
        existing = self._table.read(matching=cells.select("id").distinct())
        joined = newest_cells(cells).join(
            existing.selectExpr("id", "ts_ms AS previous_ts_ms"), "id", "left"
        )
        self._table.merge(
            batch, joined.filter("coalesce(ts_ms > previous_ts_ms, true)")
        )

    def read(self) -> DataFrame:
        """Return the cells with their ``change`` type and prior timestamp, ``previous_ts_ms``."""
        return _with_change(self._table, schemas.CELLS, "ts_ms", "updated")


class Heads:
    """Maintain the most complete report for each history."""

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType([*schemas.LINEAGE, *schema_of(previous_id=STRING)])
        self._table = KeyedTable(spark, path, schema, ["checksum"])

    def merge(self, batch: int, lineage: DataFrame) -> None:
        """Insert new histories, and replace a head when ``lineage`` has a higher-ranked row."""
        existing = self._table.read(matching=lineage.select("checksum").distinct())
        existing_ranks = existing.selectExpr("checksum", f"{COMPLETENESS} AS incumbent")
        upserts = (
            head_records(lineage)
            .join(existing_ranks, "checksum", "left")
            .filter(f"coalesce({COMPLETENESS} < incumbent, true)")
        )
        self._table.merge(batch, upserts.selectExpr("*", "incumbent.id AS previous_id"))

    def read(self) -> DataFrame:
        """Return the heads with their ``change`` type and the prior head's id, ``previous_id``."""
        return _with_change(self._table, schemas.LINEAGE, "id", "replaced")


class ForkedHeads:
    """Maintain all heads of each history, including forks.

    Any report that supersedes another is either a head or superseded by one, so only heads need to
    be stored. All heads are kept so that readers can choose their own limit per history.
    """

    def __init__(self, spark: SparkSession, path: str):
        # Key on the chain: it is unique among a history's heads, while ids may repeat or be null.
        keys = ["checksum", "checksum_all"]
        self._table = KeyedTable(
            spark, path, schemas.LINEAGE, keys, shard_by=["checksum"]
        )

    def merge(self, batch: int, lineage: DataFrame) -> None:
        """Recompute heads from ``lineage`` and the matching stored heads, and write the changes."""
        keys = list(self._table.keys)
        columns = schemas.LINEAGE.names
        incoming = lineage_candidates(lineage).select(*columns)
        existing = self._table.read(matching=incoming.select("checksum").distinct())
        with cached(existing.select(*columns)) as existing_heads:
            before = existing_heads.selectExpr(*keys, "struct(*) AS old")
            after = all_heads(existing_heads.union(incoming)).selectExpr(
                *keys, "struct(*) AS new"
            )
            changes = (
                after.join(before, keys, "full")
                .filter("new IS DISTINCT FROM old")
                .selectExpr("coalesce(new, old) AS head", "new IS NULL AS deleted")
            )
            self._table.merge(batch, changes.select("head.*", "deleted"))

    def read(self, max_rec_per_group: int = 3) -> DataFrame:
        """Return each history's top heads by ``head_rank``, labeled ``kept`` or ``inserted``."""
        change_expr = (
            f"IF(batch < {self._table.last_batch()}, 'kept', 'inserted') AS change"
        )
        heads = head_records(self._table.read(), max_rec_per_group)
        return heads.selectExpr(*schemas.LINEAGE.names, "head_rank", change_expr)


class Orphans:
    """Maintain all superseded report ids, and each day's top-ranked report for later comparisons.

    Orphan ids are never removed, so ``<path>/orphans`` is append-only.
    """

    def __init__(self, spark: SparkSession, path: str):
        winner_schema = StructType(
            [schemas.DAYS[name] for name in ("checksum", *RANKED_BY)]
        )
        id_schema = schema_of(id=STRING)
        self._winners = KeyedTable(
            spark, f"{path}/winners", winner_schema, ["checksum"]
        )
        self._orphans = KeyedTable(
            spark, f"{path}/orphans", id_schema, ["id"], append_only=True
        )

    def merge(self, batch: int, days: DataFrame) -> None:
        """Rank ``days`` against the stored winner for each checksum, and update both tables.

        Both are read as of before this batch, so a failure between the two writes is safe to retry.
        """
        incoming = days.selectExpr(*self._winners.schema.names, "false AS stored")
        # Lookups scan their keys several times, so cache them. The first batch needs no lookup.
        maybe_cache = _cache_eagerly if self._winners.last_batch() >= 0 else nullcontext
        with (
            maybe_cache(incoming),
            cached(self._rivals(batch, incoming)) as candidates,
            cached(
                best_per_group(candidates, ["checksum"], BEST_FIRST, size_as="holders")
            ) as winners,
        ):
            self._winners.merge(batch, winners.filter("NOT stored"))
            outcomes = report_outcomes(
                candidates.selectExpr("checksum", f"{RANK} AS rank"), winners
            )
            with maybe_cache(outcomes.filter("is_orphan").select("id")) as orphan_ids:
                existing_orphans = self._orphans.read(before=batch, matching=orphan_ids)
                self._orphans.merge(
                    batch, orphan_ids.join(existing_orphans, "id", "left_anti")
                )

    def ids(self) -> DataFrame:
        """Return the ``id`` of every orphan found so far."""
        return self._orphans.read().select("id")

    def read(self) -> DataFrame:
        """Return each orphan with its ``status`` relative to the latest batch.

        The status is ``earlier`` if it was already an orphan, ``displaced`` if the batch superseded
        it, or ``on_arrival`` if it arrived already superseded. Any previously seen report that was
        not an orphan must have been in the winners table.
        """
        last_batch = self._orphans.last_batch()
        prior_winners = (
            self._winners.read(before=last_batch)
            .selectExpr("id", "true AS was_winner")
            .distinct()
        )
        status = f"""CASE WHEN batch < {last_batch} THEN 'earlier'
                          WHEN was_winner THEN 'displaced'
                          ELSE 'on_arrival' END AS status"""
        return (
            self._orphans.read()
            .join(prior_winners, "id", "left")
            .selectExpr("id", status)
        )

    def _rivals(self, batch: int, incoming: DataFrame) -> DataFrame:
        """Return the distinct union of ``incoming`` and the ``stored`` winners of its checksums."""
        columns = self._winners.schema.names
        checksums = incoming.select("checksum").distinct()
        existing_winners = self._winners.read(before=batch, matching=checksums)
        return (
            incoming.union(existing_winners.selectExpr(*columns, "true AS stored"))
            .groupBy(*columns)
            .agg(F.expr("any(stored) AS stored"))
        )


@contextmanager
def _cache_eagerly(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` eagerly so that concurrent stages do not each recompute them."""
    with cached(rows):
        rows.count()
        yield rows


def _with_change(
    table: KeyedTable, schema: StructType, tracked_column: str, changed: str
) -> DataFrame:
    """Read the table with the latest batch's change type and the prior ``tracked_column`` value."""
    is_unchanged = f"batch < {table.last_batch()}"
    previous_column = f"previous_{tracked_column}"
    return table.read().selectExpr(
        *schema.names,
        f"""CASE WHEN {is_unchanged} THEN 'kept'
                 WHEN {previous_column} IS NULL THEN 'inserted'
                 ELSE '{changed}' END AS change""",
        f"IF({is_unchanged}, {tracked_column}, {previous_column}) AS {previous_column}",
    )
