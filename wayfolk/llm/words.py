"""Vectorized word tokenization and hashing for batches of texts, run on executors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables flagging which byte values are part of a word. Non-ASCII bytes always are.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# Intermediate arrays are roughly a dozen times the size of the text, so limit how much a task processes at once.
BYTES_PER_SLICE = 2 * 2**20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Attributes:
        data: the UTF-8 bytes of all texts, each followed by a newline.
        text_starts: the start offset of each text in ``data``, followed by the end offset of the last one.
        starts: the start offset of each word in ``data``.
        ends: the end offset of each word in ``data``.
        firsts: the index of each text's first word, followed by the total word count.
        hashes: the 64-bit hash of each word.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_byte_table: bytes = NON_SPACE, lower: bool = False
    ) -> "Words":
        """Tokenize ``texts`` using ``word_byte_table``, optionally lowercasing ASCII. Nulls are treated as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        lines = pc.binary_join_element_wise(
            pc.ascii_lower(texts) if lower else texts, "", "\n"
        )
        text_starts = offsets(pc.binary_length(lines).to_numpy())
        data = np.frombuffer(lines.buffers()[2] or b"", np.uint8, text_starts[-1])
        in_word = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data,
            text_starts,
            starts,
            ends,
            starts.searchsorted(text_starts),
            _hash_spans(data, starts, ends),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start position of each sliding window of ``width`` words within a text."""
        return spread(np.maximum(self.counts - width + 1, 0))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``BYTES_PER_SLICE`` in the ``text`` column."""
    for batch in batches:
        for start, stop in slice_bounds(batch["text"]):
            yield batch[start:stop]


def slice_bounds(texts: pa.Array) -> list[tuple[int, int]]:
    """Return the [start, stop) row ranges used by ``slice_batches``."""
    byte_offsets = offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    starts = np.flatnonzero(flag_run_starts(byte_offsets // BYTES_PER_SLICE)).tolist()
    return list(zip(starts, [*starts[1:], len(texts)]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` hashes into one n-gram hash."""
    num_ngrams = max(len(hashes) - width + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(width):
        ngram_hashes *= _GOLDEN
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given ``sizes``, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand segment ``sizes`` into each element's segment index and its offset within that segment."""
    segment_idx = np.repeat(np.arange(len(sizes)), sizes)
    return segment_idx, np.arange(len(segment_idx)) - offsets(sizes)[segment_idx]


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag each row that differs from the previous row in any column. The first row is always flagged."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span by summing position-dependent hashes of its 8-byte chunks, to avoid looping over long words."""
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    chunk_counts = (ends - starts + 7) // 8
    span_idx, chunk_idx = spread(chunk_counts)
    chunk_starts = starts[span_idx] + 8 * chunk_idx
    excess_bits = (8 * np.maximum(chunk_starts + 8 - ends[span_idx], 0)).astype(
        np.uint64
    )
    chunk_hashes = mix64(
        (uint64_view[chunk_starts] << excess_bits)
        ^ mix64(ends[span_idx] - chunk_starts)
    )
    return np.add.reduceat(chunk_hashes, offsets(chunk_counts)[:-1])
