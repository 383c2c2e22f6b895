"""Executor-side steps of substring deduplication: window indexing and relative Lempel-Ziv (RLZ) parsing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wayfolk.llm.words import (
    Words,
    flag_run_starts,
    hash_ngrams,
    mix64,
    offsets,
    slice_batches,
    spread,
)

# A window's anchor is its minimizer: the smallest hash among n-grams of this many words. Equal windows share an anchor.
SEED_WORDS = 7
# An anchor that occurs more often than this in one input slice is a hot key, flagged in the ``crowded`` column.
_LOCAL_FREQUENCY_THRESHOLD = 3

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
PARSED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": _SPANS_TYPE,
    }
)


@dataclass(frozen=True)
class Reference:
    """The RLZ reference: blocks of earlier text, concatenated earliest first.

    Attributes:
        words: the hash of each word.
        limits: the end offset of each word's block.
        own_positions: each word's position in the document being parsed, or -1 if it is from an earlier document.
    """

    words: np.ndarray
    limits: np.ndarray
    own_positions: np.ndarray


def find_long_factors(
    word_hashes: np.ndarray, reference: Reference, window: int
) -> Iterator[tuple[int, int]]:
    """Greedily parse ``word_hashes`` against ``reference``, yielding factors [start, end) of at least ``window`` words.

    A factor starts at the next window with an earlier occurrence in the reference and extends as long as the words
    match. A duplicate may straddle the end of a factor, so parsing resumes at the first window that crosses it.
    """
    valid_starts = np.flatnonzero(
        np.arange(len(reference.words)) + window <= reference.limits
    )
    if not len(valid_starts):
        return
    ref_hashes, first_idx = np.unique(
        hash_ngrams(reference.words, window)[valid_starts], return_index=True
    )
    window_hashes = hash_ngrams(word_hashes, window)
    lookup_idx = ref_hashes.searchsorted(window_hashes).clip(max=len(ref_hashes) - 1)
    ref_starts = valid_starts[first_idx[lookup_idx]]
    match_starts = np.flatnonzero(
        (ref_hashes[lookup_idx] == window_hashes)
        & (reference.own_positions[ref_starts] < np.arange(len(window_hashes)))
    )

    cursor = 0
    while cursor < len(match_starts):
        start = int(match_starts[cursor])
        block = reference.words[
            ref_starts[start] : reference.limits[ref_starts[start]]
        ][: len(word_hashes) - start]
        mismatches = block != word_hashes[start : start + len(block)]
        end = start + (int(mismatches.argmax()) if mismatches.any() else len(block))
        if end - start >= window:
            yield start, end
        cursor = match_starts.searchsorted(max(start, end - window), "right")


def anchor_runs(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs [start, stop) of consecutive windows that share an anchor.

    A hot anchor is emitted for only one run per slice. Its other runs are already known to repeat it, so they are
    merged where adjacent and given a synthetic anchor that distributes them across all tasks.
    """
    seed_words = min(SEED_WORDS, window)
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        text_idx, position = words.windows(window)
        seeds = hash_ngrams(words.hashes, seed_words)
        minimizer_idx = _sliding_argmin(seeds, window - seed_words + 1)[
            words.firsts[text_idx] + position
        ]
        run_starts = np.flatnonzero(flag_run_starts(minimizer_idx))
        anchor = seeds[minimizer_idx[run_starts]]
        text_idx = text_idx[run_starts]
        start = position[run_starts]
        doc = batch["doc"].to_numpy()[text_idx]

        _, first_idx, inverse, counts = np.unique(
            anchor, return_index=True, return_inverse=True, return_counts=True
        )
        is_hot = counts[inverse] > _LOCAL_FREQUENCY_THRESHOLD
        is_hot_repeat = is_hot & (first_idx[inverse] != np.arange(len(run_starts)))
        keep_mask = ~is_hot_repeat | flag_run_starts(is_hot_repeat, text_idx)
        anchor = np.where(
            is_hot_repeat, _hash_position(doc, start), anchor.view(np.int64)
        )
        columns = {
            "anchor": anchor[keep_mask],
            "doc": doc[keep_mask],
            "start": start[keep_mask],
        }
        stop = start[keep_mask] + np.diff(run_starts[keep_mask], append=len(position))
        yield pa.record_batch({**columns, "stop": stop, "crowded": is_hot[keep_mask]})


def fingerprints(
    batches: Iterable[pa.RecordBatch], window: int, block_words: int
) -> Iterator[pa.RecordBatch]:
    """Fingerprint each window in each text's ``runs``, adding a ``route`` shuffle key shared by equal windows.

    An anchor's windows are packed into one row, or emitted individually if the anchor is hot. Among duplicate windows
    in a slice, only the earliest fingerprint is shuffled. The rest point to its block via ``source`` and ``block``.
    """
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        route, start, stop = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        text_idx, _ = spread(batch["runs"].value_lengths().to_numpy())
        # Texts with the same id share its runs, which may extend past the end of the shorter texts.
        run_idx, offset = spread(
            (np.minimum(stop, words.counts[text_idx] - window + 1) - start).clip(min=0)
        )
        doc, position = (
            batch["doc"].to_numpy()[text_idx[run_idx]],
            start[run_idx] + offset,
        )
        fingerprint = hash_ngrams(words.hashes, window)[
            words.firsts[text_idx[run_idx]] + position
        ].view(np.int64)

        sort_idx = np.lexsort((position, doc))
        doc, position, fingerprint, route = (
            column[sort_idx] for column in (doc, position, fingerprint, route[run_idx])
        )
        _, first_idx, inverse = np.unique(
            fingerprint, return_index=True, return_inverse=True
        )
        source = doc[first_idx[inverse]]
        block = position[first_idx[inverse]] // block_words
        is_first = first_idx[inverse] == np.arange(len(doc))
        route = np.where(
            is_first,
            np.where(route == 0, fingerprint, route),
            _hash_position(doc, position),
        ).astype(np.int32)

        is_run_start = flag_run_starts(
            is_first, doc, route, position - np.arange(len(doc))
        )
        row_starts = np.flatnonzero(
            np.where(
                is_first, is_run_start, flag_run_starts(is_first, doc, source, block)
            )
        )
        list_offsets = offsets(is_first)[np.append(row_starts, len(doc))].astype(
            np.int32
        )
        columns = {
            "route": route[row_starts],
            "doc": doc[row_starts],
            "start": position[row_starts],
            "fingerprints": pa.ListArray.from_arrays(
                list_offsets, fingerprint[is_first]
            ),
            "source": pa.array(source[row_starts], mask=is_first[row_starts]),
            "block": pa.array(block[row_starts], mask=is_first[row_starts]),
        }
        yield pa.record_batch(columns)


def parse(
    batches: Iterable[pa.RecordBatch], window: int, block_words: int
) -> Iterator[pa.RecordBatch]:
    """Factorize each text against its sorted ``blocks`` and remove the spans covered by long factors."""
    for batch in slice_batches(batches):
        words, docs = Words.of(batch["text"]), batch["doc"].fill_null(0).to_numpy()
        source, block_number, block_texts = batch["blocks"].flatten().flatten()
        blocks = Words.of(block_texts)
        block_counts = batch["blocks"].value_lengths().fill_null(0).to_numpy()
        block_idx, offset = spread(blocks.counts)
        is_same_doc = source.to_numpy() == np.repeat(docs, block_counts)
        own_positions = np.where(
            is_same_doc[block_idx],
            block_number.to_numpy()[block_idx] * block_words + offset,
            -1,
        )
        block_ends = blocks.firsts[block_idx + 1]
        ref_offsets = blocks.firsts[offsets(block_counts)]

        texts, spans = batch["text"].to_pylist(), [[] for _ in docs]
        for row in np.flatnonzero(block_counts):
            doc_slice = slice(*words.firsts[row : row + 2])
            ref_slice = slice(*ref_offsets[row : row + 2])
            reference = Reference(
                blocks.hashes[ref_slice],
                block_ends[ref_slice] - ref_slice.start,
                own_positions[ref_slice],
            )
            spans[row] = _merge_spans(
                find_long_factors(words.hashes[doc_slice], reference, window)
            )
            texts[row] = (
                _remove_spans(spans[row], words, row) if spans[row] else texts[row]
            )
        removed_counts = [
            sum(end - start for start, end in doc_spans) for doc_spans in spans
        ]
        yield pa.record_batch(
            [batch["doc"], texts, words.counts, removed_counts, spans], PARSED_SCHEMA
        )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``width`` values by their upper 32 bits, taking the first on ties."""
    minima = values >> 32 << 32 | np.arange(len(values), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima << 32 >> 32).astype(np.int64)


def _hash_position(doc: np.ndarray, position: np.ndarray) -> np.ndarray:
    return mix64(mix64(doc) + position.astype(np.uint64)).view(np.int64)


def _merge_spans(factors: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    spans = []
    for start, end in factors:
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end))
    return spans


def _remove_spans(spans: list[tuple[int, int]], words: Words, row: int) -> str:
    first_word = words.firsts[row]
    starts = [
        words.text_starts[row],
        *(words.ends[first_word + end - 1] for _, end in spans),
    ]
    stops = [
        *(words.starts[first_word + start] for start, _ in spans),
        words.text_starts[row + 1] - 1,
    ]
    return b"".join(
        words.data[start:stop] for start, stop in zip(starts, stops)
    ).decode()
