"""Words and n-gram keys for a whole Arrow batch of texts at once, for use inside tasks."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 4 << 20

#: A class for every byte. A word is a run of bytes of one class, and class 0 separates words.
WHITESPACE_BYTE_CLASSES = bytes(
    0 if chr(byte) in string.whitespace else 1 for byte in range(256)
)
PUNCTUATION_BYTE_CLASSES = bytes(
    2 if chr(byte) in string.punctuation else WHITESPACE_BYTE_CLASSES[byte]
    for byte in range(256)
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(column: str = "text") -> Column:
    """The text that the operators see: null is empty, and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def iter_text_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut an array into runs of whole texts, each of ``n_bytes`` and one text more at most."""
    _, offsets = to_binary_buffers(texts)
    return runs(offsets[:-1] // n_bytes)


def split_batches(
    batches: Iterator[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into the :func:`slices` of their ``text`` column."""
    return (
        batch[piece]
        for batch in batches
        for piece in iter_text_slices(batch["text"], n_bytes)
    )


def release_memory() -> None:
    """Give back what Arrow and NumPy have freed. A reused worker would otherwise keep its peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def runs(values: np.ndarray) -> Iterator[slice]:
    """Yield the place of every run of equal values."""
    starts = np.flatnonzero(mark_run_starts(values)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row, and each row that differs from the one before it in some column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for values in columns:
        starts[1:] |= values[1:] != values[:-1]
    return starts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return where each of several consecutive pieces begins, and then where the last ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def to_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View strings or binaries, none of them null, as their joined bytes and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_binary_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`bytes_of`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts, one text after the other."""

    data: np.ndarray  # the UTF-8 bytes of all texts
    offsets: np.ndarray  # where each text begins in them
    starts: np.ndarray  # where each word begins
    ends: np.ndarray  # where it ends
    lengths: np.ndarray  # the number of words of each text
    vocabulary: pa.Array  # the distinct words
    codes: np.ndarray  # each word's place in the vocabulary

    def vocabulary_hashes(self) -> np.ndarray:
        """Hash each distinct word to 64 bits, alike in every task."""
        hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))

    def hashes(self) -> np.ndarray:
        """Hash every word."""
        return self.vocabulary_hashes()[self.codes]

    def code_points_before(self, places: np.ndarray) -> np.ndarray:
        """Convert places in ``data`` from bytes to code points."""
        return places - np.searchsorted(np.flatnonzero(self.data >> 6 == 0b10), places)


def split_words(
    texts: pa.Array, classes: bytes = WHITESPACE_BYTE_CLASSES
) -> TokenizedTexts:
    """Split texts, none of them null, into words."""
    data, offsets = to_binary_buffers(texts)
    kinds = np.frombuffer(data.tobytes().translate(classes), np.uint8)
    inside = kinds != 0
    edges = np.append(mark_run_starts(kinds), True)
    edges[offsets] = True
    starts = np.flatnonzero(inside & edges[:-1])
    ends = np.flatnonzero(inside & edges[1:]) + 1
    encoded = from_binary_buffers(
        data[inside], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    lengths = np.diff(np.searchsorted(starts, offsets))
    codes = encoded.indices.to_numpy()
    return TokenizedTexts(
        data, offsets, starts, ends, lengths, encoded.dictionary, codes
    )


def word_text_indices(lengths: np.ndarray) -> np.ndarray:
    """For every word, return the number of its text."""
    return np.repeat(np.arange(len(lengths)), lengths)


def word_positions(lengths: np.ndarray) -> np.ndarray:
    """For every word, return how many words of its text come before it."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def ngram_keys(hashes: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield, for n from 1 to ``order``, the 64-bit key of the n-gram that ends at each word.

    A key means nothing where fewer than n - 1 words of the same text come before.
    """
    keys = hashes
    yield keys
    for _ in range(order - 1):
        keys = np.roll(_mix_hash(keys), 1) + hashes
        yield keys


def longest_ngram_keys(hashes: np.ndarray, order: int) -> np.ndarray:
    """Return only the last of :func:`ngram_keys`."""
    return next(islice(ngram_keys(hashes, order), order - 1, None))


def argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return the permutation that sorts hashed keys.

    Sorting values is several times faster than sorting places. So the places ride along in the low
    bits, and a second sort, of an almost sorted array, settles the few keys that differ only there.
    """
    n_bits = np.uint64(len(keys).bit_length())
    tagged = np.sort(keys >> n_bits << n_bits | np.arange(len(keys), dtype=np.uint64))
    order = (tagged & (np.uint64(1) << n_bits) - np.uint64(1)).view(np.int64)
    return order[np.argsort(keys[order], kind="stable")]


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """For every hashed key, return its place among the sorted distinct keys."""
    order = argsort_keys(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(mark_run_starts(keys[order]), dtype=np.int32) - 1
    return ranks


def count_keys_per_text(keys: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For every key, count its occurrences in its own text."""
    ranks = dense_ranks(_mix_hash(keys + texts.astype(np.uint64)))
    return np.bincount(ranks)[ranks]


def _mix_hash(keys: np.ndarray) -> np.ndarray:
    return (keys ^ (keys >> np.uint64(29))) * _ODD_MULTIPLIER
