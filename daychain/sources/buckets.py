"""Parquet tables bucketed by a key, so downstream jobs can group by it without a shuffle.

A hot key would skew its bucket and cause a straggler task in every such job. Rows with hot keys are
therefore stored separately, in unbucketed files that can be split across any number of tasks.

Spark only reads bucket specs from its catalog. A table is registered there just long enough to
write it or plan a scan, and later sessions only need its sidecar file. Other readers see the
directory as an ordinary table partitioned by ``spread``.

An incremental table is a directory of such tables, one per numbered ``delivery``, with the same
bucket spec. Only new rows are shuffled, and all deliveries are read in one bucketed scan.
"""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daychain.functions.quoting import identifier, literal
from daychain.operators.skew import HotKeys, find_hot_keys
from daychain.schemas import BIGINT, STRING, schema_of
from daychain.session import settings
from daychain.sources.files import HadoopFiles
from daychain.sources.footers import ParquetFiles
from daychain.sources.parquet import (
    DEFAULT_WRITE_OPTIONS,
    Storage,
    require_columns,
    write_parquet,
)
from daychain.sources.stages import list_finished_stages, run_stage

BUCKETS_FILE = "_buckets.json"

_BUCKETED, _SPREAD = "spread=false", "spread=true"
_DELIVERY_PREFIX = "delivery="
_PARTITION_SCHEMA = schema_of(delivery=BIGINT, spread=STRING)
# Discover partitions from the directory layout, as the catalog entry is dropped before the read.
_PARTITION_DISCOVERY_SETTINGS = {"spark.sql.hive.manageFilesourcePartitions": "false"}


class BucketedTable(NamedTuple):
    """A table split into rows with regular keys (``bucketed``) and hot keys (``spread``)."""

    bucketed: DataFrame
    spread: DataFrame

    @property
    def rows(self) -> DataFrame:
        return self.bucketed.union(self.spread)


def write_bucketed(
    rows: DataFrame,
    path: str,
    key: str,
    buckets: int,
    storage: Storage = DEFAULT_WRITE_OPTIONS,
) -> BucketedTable:
    """Write ``rows`` to the new directory ``path``, one file per bucket, and read the table back.

    Each bucket is read by a single task, so aim for about one bucket per 128 MiB of data.
    """
    spark = rows.sparkSession
    files = HadoopFiles(spark)
    if files.exists(path):
        raise FileExistsError(f"{path} already exists")
    hot_keys = find_hot_keys(rows, [key])
    writer = rows.filter(f"NOT ({hot_keys.is_hot})").repartition(buckets, key).write
    with _temp_table_name(spark) as table_name:
        writer.bucketBy(buckets, key).sortBy(key).options(
            **storage.options
        ).saveAsTable(
            table_name, "parquet", path=files.qualified(f"{path}/{_BUCKETED}")
        )
    write_parquet(rows.filter(hot_keys.is_hot), f"{path}/{_SPREAD}", storage)
    metadata = {
        "key": key,
        "buckets": buckets,
        "schema": rows.schema.toNullable().jsonValue(),
        "hot": {"hashes": sorted(hot_keys.pieces), "modulus": hot_keys.buckets},
    }
    files.write_text(f"{path}/{BUCKETS_FILE}", json.dumps(metadata))
    return _open(spark, path, metadata)


def is_bucketed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a complete table written by :func:`write_bucketed`."""
    return HadoopFiles(spark).exists(f"{path}/{BUCKETS_FILE}")


def read_bucketed(spark: SparkSession, path: str) -> BucketedTable:
    """Read a table written by :func:`write_bucketed` in this or any other session.

    If a file is corrupt or has a missing column or type mismatch, raises an error naming that file.
    """
    metadata = _read_bucket_metadata(HadoopFiles(spark), path)
    require_columns(ParquetFiles(spark, path), StructType.fromJson(metadata["schema"]))
    return _open(spark, path, metadata)


def add_delivery(
    rows: DataFrame,
    path: str,
    delivery: int,
    key: str,
    buckets: int,
    storage: Storage = DEFAULT_WRITE_OPTIONS,
) -> None:
    """Append ``rows`` to the table at ``path`` without reading or modifying existing data.

    Deliveries can be added in any order, but not concurrently. Retrying a delivery number skips it
    if complete and rewrites it if interrupted. Rows are not deduplicated across deliveries. Raises
    ``ValueError`` if the schema or bucket spec differs from the table's.
    """
    spark = rows.sparkSession
    if any(
        not name.startswith((_DELIVERY_PREFIX, ".", "_"))
        for name in HadoopFiles(spark).names_in(path)
    ):
        raise FileExistsError(f"{path} holds something other than deliveries")
    new_spec = _format_bucket_spec(rows.schema, key, buckets)
    for metadata in _list_deliveries(spark, path).values():
        existing_spec = _format_bucket_spec(
            StructType.fromJson(metadata["schema"]),
            metadata["key"],
            metadata["buckets"],
        )
        if existing_spec != new_spec:
            raise ValueError(
                f"{path} has {existing_spec}, but the delivery has {new_spec}"
            )
    delivery_path = f"{path}/{_DELIVERY_PREFIX}{delivery:d}"
    run_stage(
        spark,
        [delivery_path],
        partial(write_bucketed, rows, delivery_path, key, buckets, storage),
    )


def has_deliveries(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`add_delivery` has started writing a table at ``path``."""
    return HadoopFiles(spark).any_match(f"{path}/{_DELIVERY_PREFIX}*/{_BUCKETED}")


def read_deliveries(spark: SparkSession, path: str) -> BucketedTable:
    """Read all finished deliveries as one table, validating files as in :func:`read_bucketed`.

    A key that is hot in any delivery is treated as hot in all of them, so its rows are never split
    between ``bucketed`` and ``spread``.
    """
    deliveries = _list_deliveries(spark, path)
    if not deliveries:
        raise FileNotFoundError(f"there is no finished delivery at {path}")
    first_metadata = next(iter(deliveries.values()))
    schema = StructType.fromJson(first_metadata["schema"])
    is_finished = _delivery_filter(deliveries)
    require_columns(ParquetFiles(spark, path, _PARTITION_SCHEMA, is_finished), schema)

    with settings(spark, _PARTITION_DISCOVERY_SETTINGS):
        bucketed = _scan(spark, path, first_metadata, _PARTITION_SCHEMA).filter(
            "spread = 'false'"
        )
    spread = spark.read.schema(StructType([*schema, *_PARTITION_SCHEMA])).parquet(path)
    hot_by_delivery = {
        delivery: _hot_keys(metadata).is_hot
        for delivery, metadata in deliveries.items()
    }
    predicates = set(hot_by_delivery.values()) - {"false"}
    is_hot = " OR ".join(["false", *sorted(predicates)])
    # Only these deliveries can have bucketed rows whose key is hot in another delivery.
    affected_deliveries = [
        delivery
        for delivery, predicate in hot_by_delivery.items()
        if predicates - {predicate}
    ]
    bucketed_hot_rows = bucketed.filter(
        f"{_delivery_filter(affected_deliveries)} AND ({is_hot})"
    )
    parts = bucketed.filter(f"NOT ({is_hot})"), spread.filter("spread = 'true'").union(
        bucketed_hot_rows
    )
    return BucketedTable(
        *(part.filter(is_finished).drop(*_PARTITION_SCHEMA.names) for part in parts)
    )


def _list_deliveries(spark: SparkSession, path: str) -> dict[int, dict]:
    """Return the bucket metadata of each finished delivery, keyed by delivery number."""
    files = HadoopFiles(spark)
    return {
        int(name.removeprefix(_DELIVERY_PREFIX)): _read_bucket_metadata(
            files, f"{path}/{name}"
        )
        for name in list_finished_stages(spark, path)
        if name.startswith(_DELIVERY_PREFIX)
    }


def _read_bucket_metadata(files: HadoopFiles, path: str) -> dict:
    return json.loads(files.read_text(f"{path}/{BUCKETS_FILE}"))


def _format_bucket_spec(schema: StructType, key: str, buckets: int) -> str:
    return f"{buckets} buckets by {key} of {schema.simpleString()}"


def _hot_keys(description: dict) -> HotKeys:
    hot_spec = description["hot"]
    return HotKeys(
        [description["key"]],
        hot_spec["modulus"],
        pieces=dict.fromkeys(hot_spec["hashes"], 1),
    )


def _delivery_filter(deliveries: Collection[int]) -> str:
    return f"delivery IN ({', '.join(map(str, deliveries))})" if deliveries else "false"


def _open(spark: SparkSession, path: str, description: dict) -> BucketedTable:
    bucketed = _scan(spark, f"{path}/{_BUCKETED}", description)
    return BucketedTable(
        bucketed, spark.read.schema(bucketed.schema).parquet(f"{path}/{_SPREAD}")
    )


def _scan(
    spark: SparkSession,
    path: str,
    description: dict,
    folders: StructType = StructType(),
) -> DataFrame:
    """Read ``path`` as a bucketed table, partitioned by the columns in ``folders``."""
    schema = StructType([*StructType.fromJson(description["schema"]), *folders])
    partition_clause = (
        f"PARTITIONED BY ({', '.join(folders.names)})" if folders.names else ""
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {partition_clause}
            CLUSTERED BY ({identifier(description["key"])}) INTO {description["buckets"]:d} BUCKETS
            LOCATION {literal(HadoopFiles(spark).qualified(path))}"""
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, then drop the table, leaving its files intact."""
    table_name = f"daychain_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
