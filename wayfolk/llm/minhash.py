"""Shingle sets and their one-permutation MinHash signatures.

Based on Li, Owen and Zhang, "One Permutation Hashing" (2012), and Shrivastava,
"Optimal Densification for Fast and Accurate Minwise Hashing" (2017).
"""

import math
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from wayfolk.llm.words import Words, flag_run_starts, hash_ngrams, mix64

_EMPTY_BIN = np.iinfo(np.uint64).max
_PROBE_BATCH_SIZE = 4


@dataclass(frozen=True)
class Banding:
    """An LSH scheme that splits signatures into ``bands`` of ``rows`` values. Two sets collide if any full band matches."""

    bands: int
    rows: int

    @classmethod
    def ensuring(
        cls, similarity: float, false_negative_rate: float, rows: int
    ) -> "Banding":
        """Choose the fewest bands that stay within ``false_negative_rate`` at the given Jaccard similarity."""
        band_match_prob = similarity**rows
        return cls(
            (
                math.ceil(math.log(false_negative_rate) / math.log1p(-band_match_prob))
                if band_match_prob < 1
                else 1
            ),
            rows,
        )

    @property
    def size(self) -> int:
        """The number of values in a signature."""
        return self.bands * self.rows

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one bucket hash per band for each signature."""
        positional_hashes = mix64(signatures + mix64(np.arange(self.size)))
        return (
            positional_hashes.reshape(len(signatures), self.bands, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct lowercased ``width``-word shingles as sorted hashes. A shorter non-blank text is one shingle."""
    words = Words.of(texts, lower=True)
    ngram_hashes = hash_ngrams(words.hashes, width)
    shingle_sets = []
    for start, stop in pairwise(words.firsts.tolist()):
        if stop - start >= width:
            sorted_hashes = np.sort(ngram_hashes[start : stop - width + 1])
            shingle_sets.append(sorted_hashes[flag_run_starts(sorted_hashes)])
        else:
            shingle_sets.append(
                hash_ngrams(words.hashes[start:stop], max(stop - start, 1))
            )
    return shingle_sets


def compute_signatures(shingle_sets: list[np.ndarray], n_bins: int) -> np.ndarray:
    """Compute MinHash signatures by splitting the hash range into ``n_bins`` and taking each set's minimum per bin."""
    hashes = np.concatenate(shingle_sets)
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    min_hashes = np.full(len(shingle_sets) * n_bins, _EMPTY_BIN)
    np.minimum.at(
        min_hashes, set_indices * n_bins + _assign_bins(hashes, n_bins), hashes
    )
    return _densify(min_hashes.reshape(len(shingle_sets), n_bins))


def _densify(min_hashes: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in a pseudorandom probe sequence seeded only by its index."""
    n_bins = min_hashes.shape[1]
    is_filled = min_hashes != _EMPTY_BIN
    dense = min_hashes.copy()
    set_indices, empty_bins = np.nonzero(
        ~is_filled & is_filled.any(axis=1, keepdims=True)
    )
    for first_probe in count(0, _PROBE_BATCH_SIZE):
        if not len(set_indices):
            return dense
        probe_bins = _assign_bins(
            mix64(
                np.arange(n_bins)[:, None] << 32
                | first_probe + np.arange(_PROBE_BATCH_SIZE)
            ),
            n_bins,
        )
        hits = is_filled[set_indices[:, None], probe_bins[empty_bins]]
        has_hit = hits.any(axis=1)
        dense[set_indices[has_hit], empty_bins[has_hit]] = min_hashes[
            set_indices[has_hit],
            probe_bins[empty_bins[has_hit], hits[has_hit].argmax(axis=1)],
        ]
        set_indices = set_indices[~has_hit]
        empty_bins = empty_bins[~has_hit]


def _assign_bins(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return ((hashes >> 32) * n_bins >> 32).astype(np.int64)
