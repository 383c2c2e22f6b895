"""Benchmark contamination detection with a prefix-filtered set similarity join, using only built-in functions.

Each sliding window of a benchmark item is a set of shingles. A document span that meets the containment
threshold must include one of the window's rarest shingles, its prefix; for full containment, the prefix is the
single rarest shingle. Only prefixes therefore need to be joined with the corpus. A shingle's offset in its window
gives the start of the candidate span, position and length filters prune spans that fall outside the document,
and the remaining candidates are verified word by word.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    md5,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from wayfolk.llm.columns import lower_ascii, pack_columns, row_key, unpack_columns
from wayfolk.operators.joins import lookup_join
from wayfolk.sources.scratch import materialize

# Matches runs of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

# Estimated memory overhead of an index entry, excluding its text: a per-word cost and a fixed cost.
_BYTES_PER_WORD, _BYTES_PER_ENTRY = 16, 128


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    Attributes:
        window_words: the number of consecutive item words to search for. A shorter item forms a single window.
        containment: the fraction of a window's shingles that must match at the same offset; 1 requires an exact match.
        shingle_words: the number of words per shingle.
        broadcast_bytes: the maximum index size for a broadcast join. Larger indexes use a shuffle join.
    """

    window_words: int = 10
    containment: float = 1.0
    shingle_words: int = 3
    broadcast_bytes: int = 128 * 2**20

    def __post_init__(self):
        if (
            not 0 < self.containment <= 1
            or min(self.window_words, self.shingle_words) < 1
        ):
            raise ValueError(
                "Containment must be above 0 and at most 1, and windows and shingles need a word"
            )

    @property
    def shingles_per_window(self) -> int:
        """The number of shingles in a full-length window."""
        return max(self.window_words - self.shingle_words + 1, 1)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Annotate each row of ``docs`` (doc_id, text) with its matches against ``benchmark`` (item_id, text).

    Matching is case-insensitive for ASCII letters only. Adds or overwrites the columns ``n_words``;
    ``spans``, the matched word ranges [start, end); ``n_hit``, the number of words in those spans;
    ``item_ids``, sorted as strings; and ``contaminated``.

    Null or blank text has no words in either table. Rows are matched on text, regardless of duplicate or null
    IDs. Duplicate items count once; an item with a null ID still matches but is omitted from ``item_ids``.
    Text is never truncated. An empty benchmark flags nothing, and empty input produces empty output.
    """
    n_words = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("long")
    joined = pack_columns(docs, key=row_key("text"), n_words=n_words).join(
        _find_contamination(docs, benchmark, config), "key", "left"
    )
    return unpack_columns(
        joined,
        n_words=col("n_words"),
        spans=coalesce("spans", array()),
        n_hit=coalesce("n_hit", lit(0)),
        item_ids=coalesce("item_ids", array()),
        contaminated=col("n_hit").isNotNull(),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag and return the rest unchanged."""
    contaminated_keys = materialize(
        _find_occurrences(docs, _build_benchmark_windows(benchmark, config), config)
        .select("key")
        .distinct()
    )
    return unpack_columns(
        pack_columns(docs, key=row_key("text")).join(
            contaminated_keys, "key", "left_anti"
        )
    )


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the merged spans, matched word count and item IDs for each contaminated row."""
    windows = _build_benchmark_windows(benchmark, config)
    occurrences = materialize(_find_occurrences(docs, windows, config))
    ranges = occurrences.groupBy("key").agg(
        sort_array(collect_set(struct("start", "end"))).alias("ranges")
    )
    matched_positions = expr(
        "array_distinct(flatten(transform(ranges, span -> sequence(span.start, span.end - 1))))"
    )
    spans = ranges.withColumn("hit", matched_positions).selectExpr(
        "key",
        "CAST(size(hit) AS long) AS n_hit",
        """zip_with(
            filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1),
            filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1),
            (first, last) -> named_struct('start', first, 'end', last + 1)
        ) AS spans""",
    )
    matched_windows = occurrences.select("key", "window_id")
    matched_items = lookup_join(
        matched_windows,
        windows.select("window_id", "item_id"),
        "window_id",
        spread_by="key",
    )
    item_ids_by_key = matched_items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return materialize(spans.join(item_ids_by_key, "key"))


def _build_benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each item's distinct sliding windows, with their words and shingle width."""
    items = benchmark.select(
        col("item_id").cast("string"), _tokenize_text().alias("words")
    ).where("size(words) > 0")
    starts = explode(
        sequence(lit(1), greatest(size("words") - config.window_words + 1, lit(1)))
    )
    windows = items.withColumn("start", starts).select(
        "item_id", F.slice("words", col("start"), config.window_words).alias("window")
    )
    metadata_columns = {
        "window_id": unhex(md5(concat_ws(" ", "window"))),
        "width": least(size("window"), lit(config.shingle_words)),
    }
    return materialize(windows.distinct().withColumns(metadata_columns))


def _find_occurrences(
    docs: DataFrame, windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row (key, window_id, start, end) per occurrence of a benchmark window."""
    entry_bytes = (
        octet_length(concat_ws("", "window"))
        + size("window") * _BYTES_PER_WORD
        + _BYTES_PER_ENTRY
    )
    widths, window_bytes = windows.agg(collect_set("width"), F.sum(entry_bytes)).first()
    max_prefix_length = (
        math.floor((1 - config.containment) * config.shingles_per_window) + 1
    )
    use_broadcast = (window_bytes or 0) * max_prefix_length <= config.broadcast_bytes

    tokenized_docs = docs.select(
        row_key("text").alias("key"), _tokenize_text().alias("words")
    )
    docs_by_width = tokenized_docs.withColumn(
        "width", explode_outer(lit(sorted(widths) or [config.shingle_words]))
    )
    shingles = (
        _explode_shingles(docs_by_width, "words")
        .withColumn("n_words", size("words"))
        .drop("width")
    )
    prefixes = _select_prefix_shingles(
        windows.drop("item_id").distinct(),
        shingles.select("shingle"),
        config,
        use_broadcast,
    )

    start = col("position") - col("offset")
    in_bounds = (start >= 0) & (start + size("window") <= col("n_words"))
    if use_broadcast:
        candidates = shingles.join(broadcast(prefixes), "shingle").where(in_bounds)
    else:
        prefix_matches = lookup_join(
            shingles.drop("words"),
            prefixes,
            "shingle",
            spread_by="xxhash64(key, position)",
        )
        candidates = prefix_matches.where(in_bounds).join(
            tokenized_docs.distinct(), "key"
        )
    verified = candidates.where(_count_aligned_shingles(start, config) >= col("needed"))
    return verified.select(
        "key", "window_id", start.alias("start"), (start + size("window")).alias("end")
    )


def _select_prefix_shingles(
    windows: DataFrame,
    corpus_shingles: DataFrame,
    config: MatchConfig,
    use_broadcast: bool,
) -> DataFrame:
    """Select each window's k + 1 rarest shingles by corpus frequency, where k is the number of allowed mismatches."""
    shingles = _explode_shingles(windows, "window").withColumnRenamed(
        "position", "offset"
    )
    if use_broadcast:
        corpus_shingles = corpus_shingles.join(
            broadcast(shingles.select("shingle").distinct()), "shingle", "left_semi"
        )
    shingle_counts = shingles.join(
        corpus_shingles.groupBy("shingle").count(), "shingle", "left"
    )
    n_shingles = size("window") - col("width") + 1
    filter_columns = {
        "rarity": row_number().over(
            Window.partitionBy("window_id").orderBy(asc_nulls_first("count"), "offset")
        ),
        "needed": ceil(n_shingles * lit(config.containment).cast("decimal(10, 9)")),
    }
    prefixes = shingle_counts.withColumns(filter_columns).where(
        col("rarity") <= n_shingles - col("needed") + 1
    )
    return materialize(prefixes.where("count > 0").drop("rarity", "count"))


def _explode_shingles(df: DataFrame, words_col: str) -> DataFrame:
    """Explode ``words_col`` into one row per n-gram of ``width`` words, with its position and ``shingle`` hash."""
    # An inner explode would make Spark add a non-empty array filter, tokenizing each text two more times.
    positions = df.select(
        "*", posexplode_outer(words_col).alias("position", "word")
    ).drop("word")
    valid_positions = positions.where(col("position") + col("width") <= size(words_col))
    return valid_positions.withColumn(
        "shingle", xxhash64(F.slice(words_col, col("position") + 1, col("width")))
    )


def _count_aligned_shingles(start: Column, config: MatchConfig) -> Column:
    """Count the shingles of ``window`` that match ``words`` at the same offset from ``start``."""
    width = col("width")
    match_conditions = (
        (offset + width <= size("window"))
        & (
            F.slice("words", start + offset + 1, width)
            == F.slice("window", offset + 1, width)
        )
        for offset in range(config.shingles_per_window)
    )
    return when(
        start >= 0,
        reduce(operator.add, (is_match.cast("int") for is_match in match_conditions)),
    ).otherwise(0)


def _tokenize_text() -> Column:
    return coalesce(
        regexp_extract_all(lower_ascii(col("text")), lit(WORD_PATTERN), 0), array()
    )
