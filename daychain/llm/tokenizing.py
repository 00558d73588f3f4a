"""Batch-encode texts with a ``tokenizers`` vocabulary, caching token ids per distinct word."""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from daychain.llm.batches import to_list_array, sizes_to_offsets, utf8_bytes
from daychain.workers import MAX_BATCH_BYTES

# Large slices amortize the cost of word cache lookups.
SLICE_BYTES = MAX_BATCH_BYTES

_MEMORY_BYTES = 16 * 1024 * 1024
_WORDS_PER_CALL = 128
_BYTES_PER_STEP = 64 * 1024

# Matches words that still split at the same boundaries when concatenated.
_JOINABLE = r"(?s)^[ \n].*[!-~\x{C0}-\x{7FF}]$"

# Synthetic text used to check that per-word encoding matches full-text encoding.
_PROBE_TEXT = "It's a  Test,\n\n of é 12 345\tcuts:\n\twe'll see... a.b,'s . .\r\nΣΟΦΟΣ 言葉 a\nb  \n"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def encoder_for(path: str) -> "WordEncoder":
    """Return the per-process encoder for a vocabulary. ``path`` must exist on every executor."""
    # Each task has one core; by default the library would start a thread per core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordEncoder(tokenizer)


class WordEncoder:
    """Caching encoder that matches the tokenizer's full-text output, adding no special tokens.

    Common pre-tokenizers never merge a visible character with following whitespace, or a letter
    with a period or comma, so texts can be split there and each word encoded separately. Words are
    cached up to ``memory_bytes``. If the tokenizer does merge them, texts are encoded unsplit.
    """

    def __init__(self, tokenizer: Tokenizer, memory_bytes: int = _MEMORY_BYTES):
        self.tokenizer = tokenizer
        self._memory_bytes = memory_bytes
        self._id_type = np.min_scalar_type(max(tokenizer.get_vocab().values()))
        self._words = pa.array([], pa.string())
        self._ids = self._encode_each(self._words)
        self._uses = np.zeros(0, np.uint8)
        probe = pa.array([_PROBE_TEXT])
        words, _ = _split_into_words(probe)
        ids_per_word = self._encode_each(words)
        is_exact = ids_per_word.flatten() == self._encode_each(probe).flatten()
        self._may_cut = is_exact and ids_per_word == self._encode_words(words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text, treating null as empty."""
        if self._may_cut:
            words, text_offsets = _split_into_words(texts)
            ids = self._recall(words)
        else:
            ids = self._encode_each(texts.fill_null(""))
            text_offsets = np.arange(len(texts) + 1)
        word_offsets = sizes_to_offsets(pc.list_value_length(ids).to_numpy())
        return ids.flatten().to_numpy(), word_offsets[text_offsets]

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up each word's token ids in the cache, encoding and caching any misses."""
        while (
            len(self._words)
            and self._words.nbytes + self._ids.nbytes > self._memory_bytes
        ):
            self._forget_a_quarter()
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.cast(pa.string())
        # Hashing the batch's few distinct words is cheaper than hashing the whole cache.
        matches = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1, np.int32)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        self._uses = np.pad(
            self._uses.clip(max=254) + (matches >= 0), (0, len(new_words))
        )
        return self._ids.take(cache_indices).take(dict_encoded.indices)

    def _forget_a_quarter(self) -> None:
        """Evict at least a quarter of the cache, least frequently used words first.

        On ties, shorter words are kept because they are more likely to recur.
        """
        sizes = pc.binary_length(self._words).to_numpy().clip(max=63).astype(np.int16)
        priorities = 64 * self._uses.astype(np.int16) - sizes
        quartile_index = len(priorities) // 4
        keep_mask = (
            priorities > np.partition(priorities, quartile_index)[quartile_index]
        )
        self._words, self._ids = self._words.filter(keep_mask), self._ids.filter(
            keep_mask
        )
        self._uses = self._uses[keep_mask]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words like :meth:`_encode_each`, at half the cost.

        Most words are concatenated, encoded as one text, and split again by token offset.
        """
        is_joinable = np.asarray(pc.match_substring_regex(words, _JOINABLE))
        sizes = [np.empty(0, np.int64)]
        ids = [np.empty(0, self._id_type)]
        for batch in _iter_batches(words.filter(is_joinable)):
            encoding = self.tokenizer.encode("".join(batch), add_special_tokens=False)
            token_ends = np.fromiter(map(itemgetter(1), encoding.offsets), np.int64)
            word_offsets = sizes_to_offsets(np.fromiter(map(len, batch), np.int64))
            sizes.append(np.diff(token_ends.searchsorted(word_offsets, "right")))
            ids.append(np.array(encoding.ids, self._id_type))
        joinable_ids = to_list_array(
            np.concatenate(ids), sizes_to_offsets(np.concatenate(sizes))
        )
        all_ids = pa.concat_arrays(
            [self._encode_each(words.filter(~is_joinable)), joinable_ids]
        )
        return all_ids.take(np.argsort(np.argsort(is_joinable, kind="stable")))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        sizes, ids = [], [np.empty(0, self._id_type)]
        for batch in _iter_batches(texts):
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            sizes.extend(map(len, batch_ids))
            ids.append(np.fromiter(chain.from_iterable(batch_ids), self._id_type))
        return to_list_array(
            np.concatenate(ids), sizes_to_offsets(np.array(sizes, np.int64))
        )


def _iter_batches(texts: pa.Array) -> Iterator[list[str]]:
    strings = texts.to_numpy(zero_copy_only=False).tolist()
    return (
        strings[i : i + _WORDS_PER_CALL]
        for i in range(0, len(strings), _WORDS_PER_CALL)
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts, with their leading whitespace, and each text's word offsets.

    Splits before whitespace only when it follows printable ASCII or a two-byte character from
    U+00C0 up, none of which is itself whitespace. A missed split only produces a longer word.
    """
    content, offsets = utf8_bytes(texts)
    is_split = np.zeros(len(content) + 1, bool)
    for start in range(0, len(content), _BYTES_PER_STEP):
        chunk = content[start : start + _BYTES_PER_STEP + 2]
        lead = chunk[:-2]
        prev = chunk[1:-1]
        current = chunk[2:]
        is_visible = ((prev > 0x20) & (prev < 0x7F)) | ((lead >= 0xC3) & (lead <= 0xDF))
        at_space = is_visible & ((current == ord(" ")) | (current == ord("\n")))
        is_letter = (prev >= ord("a")) & (prev <= ord("z"))
        at_punctuation = is_letter & ((current == ord(".")) | (current == ord(",")))
        is_split[start + 2 :][: len(current)] = at_space | at_punctuation
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    buffers = pa.py_buffer(splits), pa.py_buffer(content)
    return pa.LargeStringArray.from_buffers(
        len(splits) - 1, *buffers
    ), splits.searchsorted(offsets)
