"""Process text in size-bounded chunks on Python workers, and convert between Arrow and NumPy."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daychain.workers import add_package_to_worker_path, limit_arrow_batch_size

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Small enough for per-character arrays to fit in the CPU cache.
CHUNK_BYTES = 256 * 1024


def map_texts(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Split ``df`` into chunks by ``text`` size and map each chunk to any number of output rows."""
    configure_text_processing(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], chunk_bytes):
                yield pa.RecordBatch.from_pydict(
                    compute(batch[chunk]), schema=arrow_schema
                )
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, output_schema)


def with_text_columns(
    df: DataFrame,
    text_col: Column | str,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed from each row's ``text_col``.

    Existing columns with the same names are overwritten. Only the text column is sent to Python,
    and nulls are treated as empty strings.
    """
    configure_text_processing(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(texts, chunk_bytes):
                columns = compute(texts[chunk].fill_null(""))
                yield pa.RecordBatch.from_pydict(
                    columns, schema=arrow_schema
                ).to_struct_array()
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for filters on its result.
    result_struct = F.arrow_udf(process_batches, output_schema).asNondeterministic()(
        text_col
    )
    temp_col = unique_column_name(df)
    fields = {name: F.col(temp_col)[name] for name in output_schema.names}
    return df.withColumn(temp_col, result_struct).withColumns(fields).drop(temp_col)


def configure_text_processing(spark: SparkSession) -> None:
    """Make the package importable on workers and limit the Arrow batch size unless already set."""
    add_package_to_worker_path(spark)
    limit_arrow_batch_size(spark)


def unique_column_name(df: DataFrame, prefix: str = "_work") -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while prefix in existing_names:
        prefix += "_"
    return prefix


def chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Return slices of whole texts, each exceeding ``chunk_bytes`` by at most its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    _, start_indices = np.unique(
        sizes_to_offsets(sizes)[:-1] // chunk_bytes, return_index=True
    )
    return (
        slice(*bounds) for bounds in pairwise([*start_indices.tolist(), len(texts)])
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of ``texts``, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position in its group, for consecutive group sizes."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(sizes)[group_indices],
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert ``matrix`` to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
