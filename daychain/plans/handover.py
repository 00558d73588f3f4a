"""Export and import tables as text without altering or silently dropping values."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from daychain.plans.results import Salvaged, write_salvaged
from daychain.sources.parquet import DEFAULT_WRITE_OPTIONS, Storage, read_parquet
from daychain.sources.text import inspect_typed_text, write_typed_text


def table_to_text(
    spark: SparkSession,
    source: str,
    schema: StructType,
    output: str,
    *,
    codec: str = "none",
    max_file_bytes: int | None = None,
    by_position: bool = False,
) -> None:
    """Write the Parquet table at ``source`` as tab-separated JSON with a schema sidecar file."""
    df = read_parquet(spark, source, schema, by_position=by_position)
    write_typed_text(df, output, exact=True, codec=codec, max_file_bytes=max_file_bytes)


def text_to_table(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    storage: Storage = DEFAULT_WRITE_OPTIONS,
) -> Salvaged:
    """Convert the text at ``source`` to a Parquet table using its schema sidecar file.

    Lines that are malformed or have a type mismatch are written to ``<output>-rejected`` with their
    errors instead of being padded with nulls.
    """
    return write_salvaged(inspect_typed_text(spark, source), output, storage)
