"""Pack tokenized documents into fixed-capacity sequences with best-two-fit bin packing.

A sequence is filled greedily with the longest pieces that fit. If space remains, its shortest piece
is swapped for the two unpacked pieces that best fill the resulting gap (Friesen and Langston,
"Analysis of a compound bin packing algorithm", 1991).

Pieces are sharded at random or by position range in a mixed training stream, and each shard is
packed independently. Each shard has the length distribution of the whole corpus, so the overhead is
about one sequence per shard and epoch. Packing uses only the lengths; the token ids are joined to
their assignments in the JVM.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daychain.functions.ordering import uniform_draw
from daychain.llm.batches import Columns, enumerate_groups, map_texts
from daychain.llm.storage import store_and_count
from daychain.llm.tokenizing import SLICE_BYTES, encoder_for
from daychain.workers import add_package_to_worker_path

CAPACITY = 2048
PIECES_PER_SHARD = 8192

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_KEYS = ("doc_id", "piece", "length")
_STREAM_COLUMNS = ("epoch", "position")
_SEQUENCE_BITS = 32


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY
) -> DataFrame:
    """Run :func:`tokenize_into_pieces` followed by :func:`pack_pieces`."""
    return pack_pieces(tokenize_into_pieces(docs, tokenizer_path, capacity), capacity)


def pack_stream(
    mixed: DataFrame, tokenizer_path: str, capacity: int = CAPACITY
) -> DataFrame:
    """Pack like :func:`pack_documents`, preserving the ``epoch`` and ``position`` from mixing."""
    pieces = tokenize_into_pieces(
        mixed, tokenizer_path, capacity, carry=_STREAM_COLUMNS
    )
    return pack_pieces(pieces, capacity, in_stream_order=True)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = 0,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in the document,
    its ``length``, and the token ``ids`` as little-endian uint32 values. A null or empty text yields
    only the end id, a null ``doc_id`` is preserved, and duplicate rows produce duplicate pieces.
    Other columns are dropped unless listed in ``carry``.
    """
    tokenize_batch = partial(_tokenize_and_split, tokenizer_path, capacity, end_id)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text", *carry)
    passthrough_fields = "".join(
        f", {name} {dtype}" for name, dtype in texts.dtypes[2:]
    )
    schema = f"doc_id long, piece int, start long, length long, ids binary{passthrough_fields}"
    return map_texts(texts, tokenize_batch, schema, SLICE_BYTES)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    pieces_per_shard: int = PIECES_PER_SHARD,
    in_stream_order: bool = False,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, placing pieces contiguously from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Existing
    ``sequence_id`` and ``offset`` columns are overwritten; other columns are preserved. Duplicate
    rows are each packed, ties in length are broken by id, and empty input produces empty output.
    The result does not depend on the input partitioning.

    With ``in_stream_order``, pieces must also have an ``epoch`` and a ``position`` from 0 to 1;
    nulls are treated as 0. Sequence ids then increase with each sequence's earliest position.
    Different epochs never share a sequence, so a model cannot copy from a repeat of the same text.
    """
    add_package_to_worker_path(pieces.sparkSession)
    rows = pieces.drop("sequence_id", "offset").selectExpr("struct(*) AS row")
    # Row ids distinguish duplicate rows; materializing them keeps them stable across retries.
    rows, num_pieces = store_and_count(
        rows.withColumn("number", F.monotonically_increasing_id())
    )
    num_shards = max(1, math.ceil(num_pieces / pieces_per_shard))
    key_cols = [f"row.{name}" for name in _PIECE_KEYS]
    if in_stream_order:
        epoch, position = (f"coalesce(row.{name}, 0)" for name in _STREAM_COLUMNS)
    else:
        epoch, position = "0", "0D"
    shard_expr = f"bigint({position if in_stream_order else uniform_draw(0, *key_cols)} * {num_shards}) AS shard"
    piece_sizes = rows.selectExpr(
        "number", *key_cols, f"{epoch} AS epoch", f"{position} AS position", shard_expr
    )

    def pack_group(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity)

    assignments = piece_sizes.groupBy("shard").applyInArrow(
        pack_group, "number long, sequence_id long, offset long"
    )
    return rows.join(assignments.hint("shuffle_hash"), "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's token ``ids``, with ``doc_ids`` and ``offsets`` for an attention mask.

    ``packed`` is the output of :func:`pack_pieces`, so each sequence fits its capacity and has
    unique offsets. A null ``doc_id`` is listed as null, a duplicate document has one entry per copy,
    and other columns are ignored. Empty input produces empty output.
    """
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (all, ids) -> concat(all, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins as lists of indices into ``lengths``, each totalling at most ``capacity``."""
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"every piece must be from 1 to {capacity} tokens long")
    pending = _PendingItems(lengths, capacity)
    while pending:
        bin_items, free_space = [], capacity
        while length := pending.longest_up_to(free_space):
            bin_items.append(pending.take(length))
            free_space -= length
        # Never swap out the first (longest) piece: that would only defer its gap to a later bin.
        while free_space and len(bin_items) > 1:
            shortest = min(bin_items[1:], key=lengths.__getitem__)
            pair = pending.tightest_pair(
                lengths[shortest] + 1, lengths[shortest] + free_space
            )
            if not pair:
                break
            bin_items.remove(shortest)
            bin_items.extend(map(pending.take, pair))
            pending.put_back(shortest)
            free_space += lengths[shortest] - sum(pair)
        yield bin_items


class _PendingItems:
    """Items not yet assigned to a bin, indexed by length.

    Available lengths are tracked in an integer bitset and a bit-reversed copy, so all pairs with a
    given sum can be found with one shift and one ``&``.
    """

    def __init__(self, lengths: Sequence[int], capacity: int):
        self._lengths, self._capacity = lengths, capacity
        self._items: dict[int, list[int]] = defaultdict(list)
        self._stock = self._mirrored = 0
        for item in reversed(range(len(lengths))):
            self.put_back(item)

    def __bool__(self) -> bool:
        return self._stock != 0

    def put_back(self, item: int) -> None:
        length = self._lengths[item]
        if not self._items[length]:
            self._toggle(length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            self._toggle(length)
        return self._items[length].pop()

    def longest_up_to(self, limit: int) -> int:
        """Return the largest available length that is at most ``limit``, or 0 if there is none."""
        return _highest_bit(self._stock, limit)

    def tightest_pair(self, min_total: int, max_total: int) -> tuple[int, int] | None:
        """Return the two available lengths with the largest sum in the range, or ``None``.

        Ties go to the most balanced pair, which saves short items for filling gaps in later bins.
        """
        for total in range(max_total, min_total - 1, -1):
            pair_mask = self._stock & (self._mirrored >> (self._capacity - total))
            shorter = _highest_bit(pair_mask, total // 2)
            if 2 * shorter == total and len(self._items[shorter]) < 2:
                shorter = _highest_bit(pair_mask, shorter - 1)
            if shorter:
                return total - shorter, shorter
        return None

    def _toggle(self, length: int) -> None:
        self._stock ^= 1 << length
        self._mirrored ^= 1 << (self._capacity - length)


def _highest_bit(bits: int, limit: int) -> int:
    return max(0, (bits & ((2 << limit) - 1)).bit_length() - 1)


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Assign each row ``number`` a sequence and offset; sequences are ordered by first piece."""
    shard = shard.sort_by(
        [(name, "ascending") for name in ("position", *_PIECE_KEYS, "epoch")]
    )
    lengths = shard["length"].to_numpy()
    epochs = shard["epoch"].to_numpy()
    first_rows, offsets = np.empty((2, len(shard)), np.int64)
    for epoch in np.unique(epochs):
        epoch_rows = np.flatnonzero(epochs == epoch)
        for bin_items in best_two_fit(lengths[epoch_rows].tolist(), capacity):
            rows = epoch_rows[bin_items]
            first_rows[rows], offsets[rows] = (
                rows.min(),
                lengths[rows].cumsum() - lengths[rows],
            )
    _, local_ids = np.unique(first_rows, return_inverse=True)
    sequence_ids = (shard["shard"][0].as_py() << _SEQUENCE_BITS) + local_ids
    return pa.table(
        {"number": shard["number"], "sequence_id": sequence_ids, "offset": offsets}
    )


def _tokenize_and_split(
    path: str, capacity: int, end_id: int, docs: pa.RecordBatch
) -> Columns:
    token_ids, doc_offsets = encoder_for(path).encode(docs["text"])
    token_ids = np.insert(
        token_ids.astype(_TOKEN_ID_DTYPE, copy=False), doc_offsets[1:], end_id
    )
    doc_offsets = doc_offsets + np.arange(len(doc_offsets))
    rows, piece_indices = enumerate_groups(-(-np.diff(doc_offsets) // capacity))
    piece_offsets = np.append(
        doc_offsets[rows] + piece_indices * capacity, len(token_ids)
    )
    buffers = [
        None,
        pa.py_buffer(piece_offsets * _TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(token_ids),
    ]
    return {
        **{name: docs[name].take(rows) for name in docs.schema.names if name != "text"},
        "piece": piece_indices,
        "start": piece_indices * capacity,
        "length": np.diff(piece_offsets),
        "ids": pa.Array.from_buffers(pa.large_binary(), len(rows), buffers),
    }
