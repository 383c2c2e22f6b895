"""Language-agnostic line features for the quality classifier: character, word shape and repetition statistics."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wayfolk.llm.words import Words, flag_run_starts, hash_ngrams, mix64, spread

_BYTE_CLASSES = {
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "stop": ".?",
    "exclamation": "!",
    "pause": ",;:'\"()-",
    "symbol": "#$%&*+/<=>@[\\]^_`{|}~",
}
_CLASS_IDS = {name: class_id for class_id, name in enumerate(_BYTE_CLASSES, start=1)}
_CLASS_OF_BYTE = bytes(
    next(
        (
            _CLASS_IDS[name]
            for name, chars in _BYTE_CLASSES.items()
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)

FEATURES = (
    *(f"{name}_bytes" for name in _BYTE_CLASSES),
    "short_words",
    "long_words",
    "capitalised_words",
    "symbol_words",
    "words_repeated_at_once",
    "words_repeated_in_line",
    "triples_repeated_in_text",
    "line_repeated_in_text",
    "starts_with_capital",
    "ends_with_stop",
    "log_words",
    "reliability",
)

_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20
# Features of a line with this many words get half the weight of those of a very long line.
_SHRINKAGE_PRIOR_WORDS = 6


@dataclass(frozen=True)
class Lines:
    """The non-blank lines in a batch of texts, in order.

    Attributes:
        text: the index of the text that each line belongs to.
        lengths: each line's length in bytes, excluding leading and trailing whitespace.
        features: one row of ``FEATURES`` per line.
    """

    text: np.ndarray
    lengths: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Extract features for each non-blank line in ``texts``."""
        words = Words.of(texts)
        text_indices, word_positions = spread(words.counts)
        line_indices = np.flatnonzero(words.data == ord("\n")).searchsorted(
            words.starts
        )
        first_word_indices = np.flatnonzero(flag_run_starts(line_indices))
        words_per_line = np.diff(first_word_indices, append=len(line_indices))
        starts = words.starts[first_word_indices]
        ends = words.ends[first_word_indices + words_per_line - 1]
        byte_classes = np.frombuffer(
            words.data.tobytes().translate(_CLASS_OF_BYTE), np.uint8
        )

        word_lengths = words.ends - words.starts
        first_byte_classes = byte_classes[words.starts]
        trigram_hashes = hash_ngrams(np.pad(words.hashes, (2, 0)), 3)
        word_masks = (
            (word_lengths <= _SHORT_WORD_BYTES) & (first_byte_classes == 0),
            word_lengths >= _LONG_WORD_BYTES,
            first_byte_classes == _CLASS_IDS["upper"],
            first_byte_classes == _CLASS_IDS["symbol"],
            ~flag_run_starts(words.hashes, line_indices),
            _flag_duplicates(words.hashes, line_indices),
            _flag_duplicates(
                np.where(
                    word_positions >= 2,
                    trigram_hashes,
                    word_positions.astype(np.uint64),
                ),
                text_indices,
            ),
        )
        byte_counts = [
            np.add.reduceat(byte_classes == class_id, starts, dtype=np.int32)
            for class_id in _CLASS_IDS.values()
        ]
        word_counts = [
            np.add.reduceat(mask, first_word_indices, dtype=np.int32)
            for mask in word_masks
        ]
        feature_columns = (
            *np.sqrt(np.array(byte_counts) / (ends - starts)),
            *np.sqrt(np.array(word_counts) / words_per_line),
            _flag_duplicates(
                np.add.reduceat(words.hashes, first_word_indices),
                text_indices[first_word_indices],
            ),
            byte_classes[starts] == _CLASS_IDS["upper"],
            byte_classes[ends - 1] == _CLASS_IDS["stop"],
            np.minimum(np.log10(words_per_line), 2) / 2,
            np.ones(len(first_word_indices)),
        )
        reliability = words_per_line / (words_per_line + _SHRINKAGE_PRIOR_WORDS)
        return cls(
            text_indices[first_word_indices],
            ends - starts,
            np.column_stack(feature_columns) * reliability[:, None],
        )


def _flag_duplicates(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occurred earlier in the same group."""
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[np.unique(hashes + mix64(group_ids), return_index=True)[1]] = False
    return is_duplicate
