"""Detection of licence notices anywhere in a text.

Notices and sliding windows of the text are represented as sets of word bigrams. MinHash LSH retrieves candidate
notices for each window, which are then verified by exact containment. A short notice has low similarity to a
large window, so notices are grouped by length. Each group has its own window size and enough bands for its
least similar true match to collide with very high probability.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    lit,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from wayfolk.llm.batches import configure_arrow_batch_size
from wayfolk.llm.license_templates import LICENSES, LICENSE_CATEGORIES, License
from wayfolk.llm.minhash import Banding
from wayfolk.llm.words import (
    ALPHANUMERIC,
    Words,
    hash_ngrams,
    mix64,
    offsets,
    slice_bounds,
    spread,
)

SHINGLE_WORDS = 2

_BAND_ROWS = 2
_FILTER_BITS = 20
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "containment": pa.float64(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    licenses: Sequence[License] = LICENSES,
    min_containment: float = 0.9,
    false_negative_rate: float = 1e-6,
) -> DataFrame:
    """Annotate each row of ``docs`` with the licences detected in its ``text``, ignoring case and punctuation.

    A notice matches when the fraction of its word bigrams in one window is at least ``min_containment``. LSH
    misses such a window with probability at most ``false_negative_rate``. Overlapping matches are resolved by
    highest containment, then by most matched bigrams. Adds or overwrites the columns ``matches``, each with its
    code point range [start, end); the distinct ``licenses``; and ``terms``, their most restrictive category,
    or null if nothing matches.

    Each row, including duplicates, is scanned independently and in full. Null or blank text has no matches, and
    empty input produces empty output.
    """
    notices = [
        _Notice.of(license_def.name, text, min_containment)
        for license_def in licenses
        for text in license_def.notices
    ]

    @arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def match_notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spans = sorted({notice.span for notice in notices})
        indexes = [
            _NoticeIndex(
                [notice for notice in notices if notice.span == span],
                false_negative_rate,
            )
            for span in spans
        ]
        for texts in batches:
            batch_matches = [
                matches
                for start, stop in slice_bounds(texts)
                for matches in _find_matches(texts[start:stop], indexes)
            ]
            yield pa.array(batch_matches, _MATCHES_TYPE)

    categories_strictest_first = (
        when(arrays_overlap("licenses", lit(names)), category)
        for category in reversed(LICENSE_CATEGORIES)
        if (
            names := [
                license_def.name
                for license_def in licenses
                if license_def.terms == category
            ]
        )
    )
    with_matches = configure_arrow_batch_size(docs).withColumn(
        "matches", match_notices(col("text").cast("string"))
    )
    with_licenses = with_matches.withColumn(
        "licenses", array_sort(array_distinct("matches.license"))
    )
    return with_licenses.withColumn(
        "terms", coalesce(*categories_strictest_first, lit(None).cast("string"))
    )


@dataclass(frozen=True)
class _Notice:
    """A notice's distinct shingles, the number required to match, and its span (the next power of two above its length)."""

    license: str
    shingles: np.ndarray
    needed: int
    span: int

    @classmethod
    def of(cls, license_name: str, text: str, min_containment: float) -> "_Notice":
        ngram_hashes = hash_ngrams(
            Words.of(pa.array([text]), ALPHANUMERIC, lower=True).hashes, SHINGLE_WORDS
        )
        if not len(ngram_hashes) or not 0 < min_containment <= 1:
            raise ValueError(
                f"A notice of {license_name} has under {SHINGLE_WORDS} words, or containment is outside (0, 1]"
            )
        shingles = np.unique(ngram_hashes)
        return cls(
            license_name,
            shingles,
            math.ceil(round(min_containment * len(shingles), 9)),
            2 ** len(ngram_hashes).bit_length(),
        )


class _NoticeIndex:
    """An LSH index of notices with the same span.

    Windows are two spans long with a stride of half a span, so any passage of up to 1.5 spans fits in one window.
    """

    def __init__(self, notices: list[_Notice], false_negative_rate: float):
        self.notices = notices
        self.window = 2 * notices[0].span
        self.stride = notices[0].span // 2
        min_similarity = min(
            notice.needed / (self.window + len(notice.shingles) - notice.needed)
            for notice in notices
        )
        self.banding = Banding.ensuring(min_similarity, false_negative_rate, _BAND_ROWS)
        self.seeds = mix64(np.arange(self.banding.size))
        self.may_be_known = np.zeros(2**_FILTER_BITS, bool)
        self.members = defaultdict(list)
        for notice_id, notice in enumerate(notices):
            self.may_be_known[notice.shingles >> (64 - _FILTER_BITS)] = True
            for bucket in self._buckets(notice.shingles):
                self.members[bucket].append(notice_id)

    def search(
        self, words: Words, shingles: np.ndarray
    ) -> Iterator[tuple[int, _Notice, np.ndarray]]:
        """Yield (text index, notice, positions of the matched shingles) for each verified match."""
        shingle_counts = np.maximum(words.counts - SHINGLE_WORDS + 1, 0)
        text_indices, window_numbers = spread(-(-shingle_counts // self.stride))
        starts = words.firsts[text_indices] + window_numbers * self.stride
        stops = np.minimum(
            starts + self.window,
            words.firsts[text_indices] + shingle_counts[text_indices],
        )
        # Skip computing signatures for windows with too few notice shingles to pass verification.
        cumulative_hits = offsets(self.may_be_known[shingles >> (64 - _FILTER_BITS)])
        for window_index in np.flatnonzero(
            cumulative_hits[stops] - cumulative_hits[starts]
            >= min(entry.needed for entry in self.notices)
        ):
            window_shingles = shingles[starts[window_index] : stops[window_index]]
            for notice_id in {
                notice_id
                for bucket in self._buckets(window_shingles)
                for notice_id in self.members.get(bucket, ())
            }:
                notice = self.notices[notice_id]
                match_matrix = window_shingles[:, None] == notice.shingles
                if match_matrix.any(axis=0).sum() >= notice.needed:
                    yield text_indices[window_index], notice, starts[
                        window_index
                    ] + match_matrix.argmax(axis=0)[match_matrix.any(axis=0)]

    def _buckets(self, shingles: np.ndarray) -> list[int]:
        return self.banding.buckets(
            mix64(shingles[:, None] ^ self.seeds).min(axis=0, keepdims=True)
        )[0].tolist()


def _find_matches(
    texts: pa.Array, indexes: list[_NoticeIndex]
) -> Iterator[list[tuple]]:
    words = Words.of(texts, ALPHANUMERIC, lower=True)
    shingles = hash_ngrams(words.hashes, SHINGLE_WORDS)
    matches_by_text = defaultdict(set)
    for index in indexes:
        for text_index, notice, positions in index.search(words, shingles):
            start = words.starts[positions.min()]
            end = words.ends[positions.max() + SHINGLE_WORDS - 1]
            matches_by_text[text_index].add(
                (
                    -len(positions) / len(notice.shingles),
                    -len(positions),
                    end - start,
                    start,
                    notice.license,
                )
            )
    for text_index in range(len(texts)):
        yield (
            _select_non_overlapping_matches(
                sorted(matches_by_text[text_index]), words, text_index
            )
            if text_index in matches_by_text
            else []
        )


def _select_non_overlapping_matches(
    ranked_matches: list[tuple], words: Words, text_index: int
) -> list[tuple]:
    """Greedily select the best non-overlapping matches and return them in text order with code point ranges."""
    text_start, text_end = words.text_starts[text_index : text_index + 2]
    code_point_offsets = offsets(
        words.data[text_start:text_end] & 0b1100_0000 != 0b1000_0000
    )
    is_covered = np.zeros(text_end - text_start, bool)
    matches = []
    for negated_containment, _, length, start, license_name in ranked_matches:
        byte_range = slice(start - text_start, start - text_start + length)
        if not is_covered[byte_range].any():
            is_covered[byte_range] = True
            matches.append(
                (
                    license_name,
                    code_point_offsets[byte_range.start],
                    code_point_offsets[byte_range.stop],
                    -negated_containment,
                )
            )
    return sorted(matches, key=lambda match: match[1])
