"""A merge-on-read Parquet table that supports upserts by key in numbered batches."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daychain.operators.prefilter import prefilter_by_keys
from daychain.operators.skew import HotKeys, join_per_key
from daychain.schemas import BIGINT, BOOLEAN, INT, schema_of
from daychain.sources.files import HadoopFiles
from daychain.sources.scratch import cached
from daychain.sources.stages import is_finished, run_stage

ROWS_PER_SHARD_SETTING = "spark.daychain.store.rowsPerShard"
DEFAULT_ROWS_PER_SHARD = 100_000

# Shard counts are powers of two, so a key's shard maps to any smaller shard count by modulo.
_MAX_SHARDS = 2**16

# Folder types: a full snapshot, compacted deltas since the last snapshot, or one batch's delta.
_WHOLE = "whole"
_GATHERED = "gathered"
_CHANGES = "changes"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per value of ``keys``, stored as one folder per batch.

    Each batch writes only a delta, and readers resolve each key to the row with the highest
    ``precedence``. Once there are ``min_changes`` delta folders, the next batch compacts them into
    its own folder, including the last full snapshot if the deltas have outgrown it. Readers thus
    scan at most ``min_changes + 1`` folders. An ``append_only`` table never receives a key twice,
    so it needs no deduplication. A ``bulky`` table holds long strings, which force sort-based
    aggregation in Spark; a full read sorts them only once, after the shuffle.

    Each folder is hash-partitioned on the ``shard_by`` columns (the keys by default), whose values
    must never change for a given key. The shard count scales with the folder's size, so point
    lookups read a few files of bounded size regardless of the table size.

    Folders are immutable and incomplete ones are ignored, so an interrupted merge leaves the table
    unchanged. Concurrent writers are not supported. Folders older than the last two snapshots are
    no longer read and can be expired.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    precedence: str = "batch"
    min_changes: int = 8
    append_only: bool = False
    shard_by: Sequence[str] | None = None
    bulky: bool = False

    def last_batch(self) -> int:
        """Return the number of the last merged batch, or -1 if there is none."""
        return max(map(_parse_batch_id, self._live_folders()), default=-1)

    def read(
        self, *, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, including the ``batch`` that wrote each row.

        ``before`` reads the table as it was before that batch. ``matching`` takes distinct lookup
        rows and filters out unmatched stored rows early to avoid shuffling them. If it includes the
        ``shard_by`` columns, unrelated shards are pruned from the scan.
        """
        folders = self._live_folders(before)
        df = self._scan(folders, self._touched_shards(folders, matching))
        if matching is not None:
            is_key_lookup = matching.columns == list(self.keys)
            join_keys = HotKeys(self.keys) if is_key_lookup else matching.columns
            df = join_per_key(prefilter_by_keys(df, matching), matching, join_keys)
        elif self.bulky and len(folders) > 1:
            # Keys are unique within a folder, so map-side aggregation would not reduce the shuffle.
            df = df.repartition(*self.keys)
        if len(folders) > 1:
            df = self._latest(df).filter("NOT deleted")
        return df.selectExpr(*self.schema.names, "batch")

    def merge(self, batch: int, changes: DataFrame) -> None:
        """Upsert ``changes``, which must have at most one row per key.

        Replaying the last batch is a no-op. A row whose optional ``deleted`` column is true is a
        tombstone that deletes its key.
        """
        live_folders = self._live_folders()
        last_batch = max(map(_parse_batch_id, live_folders), default=-1)
        if batch < max(last_batch, 0):
            raise ValueError(
                f"batch numbers must rise from 0, but {batch} follows {last_batch}"
            )
        if batch == last_batch:
            log.warning(
                "%s already has batch %d; its rows are not merged again",
                self.path,
                batch,
            )
            return

        deleted_expr = "deleted" if "deleted" in changes.columns else "false AS deleted"
        with cached(
            changes.selectExpr(*self.schema.names, f"{batch}L AS batch", deleted_expr)
        ) as df:
            self._write(batch, df, live_folders)

    def _write(self, batch: int, df: DataFrame, live_folders: Sequence[str]) -> None:
        """Write the folder for ``batch``, compacting live folders into it when needed."""
        if live_folders and len(live_folders) <= self.min_changes:
            folder_type, folders_to_compact = _CHANGES, []
        elif live_folders and not self._changes_outweigh_copy(live_folders):
            folder_type = _GATHERED
            folders_to_compact = live_folders[:-1]
        else:
            folder_type = _WHOLE
            folders_to_compact = live_folders
        if folders_to_compact:
            df = self._scan(folders_to_compact).union(df)
        num_shards = self._shards_for(df.count())
        if folders_to_compact:
            df = self._latest(df)
        if folder_type == _WHOLE:
            df = df.filter("NOT deleted")

        folder = f"{self.path}/{batch:019d}-{num_shards}-{folder_type}"
        sharded = df.selectExpr("*", f"{self._shard(num_shards)} AS shard").hint(
            "rebalance", "shard"
        )
        run_stage(
            self.spark,
            [folder],
            partial(sharded.write.parquet, folder, partitionBy="shard"),
        )

    def _shards_for(self, row_count: int) -> int:
        rows_per_shard = int(
            self.spark.conf.get(ROWS_PER_SHARD_SETTING, str(DEFAULT_ROWS_PER_SHARD))
        )
        return min(
            2 ** (max(row_count - 1, 0) // rows_per_shard).bit_length(), _MAX_SHARDS
        )

    def _shard(self, num_shards: int) -> str:
        # The seed keeps sharding independent of the hashes used to detect and split hot keys.
        return f"int(pmod(xxhash64(1, {', '.join(self.shard_by or self.keys)}), {num_shards}))"

    def _touched_shards(
        self, folders: Sequence[str], matching: DataFrame | None
    ) -> list | None:
        """Return the shard ids of ``matching`` at the highest shard count, or None to scan all."""
        if matching is None or not set(self.shard_by or self.keys) <= set(
            matching.columns
        ):
            return None
        num_shards = max(map(_parse_shard_count, folders), default=1)
        if num_shards == 1:
            return None
        return matching.selectExpr(f"collect_set({self._shard(num_shards)})").first()[0]

    def _live_folders(self, before: int | None = None) -> list[str]:
        """List the live delta folders, newest first, followed by their base snapshot."""
        fs, live_folders = HadoopFiles(self.spark), []
        folder_types = (_WHOLE, _GATHERED, _CHANGES)
        for name in reversed(fs.names_in(self.path)):
            is_eligible = name.endswith(folder_types) and (
                before is None or _parse_batch_id(name) < before
            )
            if is_eligible and is_finished(fs, f"{self.path}/{name}"):
                live_folders.append(name)
                if name.endswith(_WHOLE):
                    break
                if name.endswith(_GATHERED):
                    folder_types = (_WHOLE,)
        return live_folders

    def _changes_outweigh_copy(self, live_folders: Sequence[str]) -> bool:
        """Check whether live deltas plus all compactions since the snapshot add up to its size.

        Earlier compactions count too. Otherwise, deltas that stay slightly smaller than the
        snapshot would be rewritten indefinitely and their tombstones would never be purged.
        """
        fs = HadoopFiles(self.spark)
        deltas = (
            name
            for name in fs.names_in(self.path)
            if live_folders[-1] < name < live_folders[0]
        )
        folders = {
            *live_folders,
            *(name for name in deltas if name.endswith(_GATHERED)),
        }
        snapshot_size, *delta_sizes = (
            fs.size(f"{self.path}/{name}") for name in sorted(folders)
        )
        return sum(delta_sizes) >= snapshot_size

    def _scan(
        self, folders: Sequence[str], shard_ids: Sequence[int] | None = None
    ) -> DataFrame:
        schema = StructType(
            [*self.schema, *schema_of(batch=BIGINT, deleted=BOOLEAN, shard=INT)]
        )

        def scan_folder(folder: str) -> DataFrame:
            df = self.spark.read.schema(schema).parquet(f"{self.path}/{folder}")
            if shard_ids is None or _parse_shard_count(folder) == 1:
                return df
            shards = sorted({shard % _parse_shard_count(folder) for shard in shard_ids})
            return df.filter(
                f"shard IN ({', '.join(map(str, shards))})" if shards else "false"
            )

        dfs = list(map(scan_folder, folders)) or [
            self.spark.read.schema(schema).parquet().limit(0)
        ]
        return reduce(DataFrame.union, dfs).drop("shard")

    def _latest(self, df: DataFrame) -> DataFrame:
        """Return the highest-precedence row for each key, including tombstones."""
        if self.append_only:
            return df
        value_columns = [name for name in df.columns if name not in self.keys]
        aggs = [
            F.expr(f"max_by({name}, {self.precedence}) AS {name}")
            for name in value_columns
        ]
        return df.groupBy(*self.keys).agg(*aggs)


def _parse_batch_id(folder: str) -> int:
    return int(folder.partition("-")[0])


def _parse_shard_count(folder: str) -> int:
    """Parse the shard count from a folder name. If absent, it is unpartitioned, so return 1."""
    _, *middle_parts, _ = folder.split("-")
    return int(middle_parts[0]) if middle_parts else 1
