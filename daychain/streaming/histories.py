"""Streaming jobs that track report histories from lineage rows and day rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from daychain.operators.lineage import lineage_candidates, mark_continued
from daychain.operators.orphans import RANKED_BY
from daychain.plans.incremental import Orphans
from daychain.plans.keyed_table import KeyedTable
from daychain.schemas import INT, STRING, schema_of
from daychain.sources.scratch import cached
from daychain.streaming.base import StreamJob

_HEADS_SCHEMA = schema_of(
    id=STRING, checksum=STRING, checksum_all=STRING, ndays_with_session_data=INT
)


class CurrentHeads(StreamJob):
    """Maintains the heads of every history, including forks, in ``<output>/heads``.

    Any report that supersedes another leads to a current head, so a micro-batch of lineage rows
    only needs to be compared with the stored heads of the affected histories. Heads are sharded by
    history, and unaffected shards are not read.
    """

    def read(self) -> DataFrame:
        return self._table().read().drop("batch")

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        candidates_df = lineage_candidates(stream).selectExpr(*_HEADS_SCHEMA.names)
        return {"heads": candidates_df.writeStream.foreachBatch(self._merge)}

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._table()
        stored_df = table.read(matching=batch_df.select("checksum").distinct()).drop(
            "batch"
        )
        combined_df = batch_df.selectExpr("*", "false AS stored").union(
            stored_df.selectExpr("*", "true")
        )
        with cached(combined_df) as candidates_df:
            changes_df = mark_continued(candidates_df, "stored").filter(
                "IF(stored, continued, NOT continued)"
            )
            table.merge(batch_id, changes_df.withColumnRenamed("continued", "deleted"))

    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.output}/heads",
            _HEADS_SCHEMA,
            ["id"],
            shard_by=["checksum"],
        )


class OrphanAlerts(StreamJob):
    """Appends a report's id to ``<output>/orphans`` when a micro-batch of day rows orphans it."""

    def read(self) -> DataFrame:
        return Orphans(self.spark, self.output).ids()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            Orphans(self.spark, self.output).merge(batch_id, batch_df)

        return {
            "orphans": stream.select("checksum", *RANKED_BY).writeStream.foreachBatch(
                merge_batch
            )
        }
