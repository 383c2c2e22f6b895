"""Remove duplicate passages from a corpus using relative Lempel-Ziv (RLZ) parsing.

The reference is the corpus itself, split into overlapping blocks of words. An index maps each document to the
blocks that contain an earlier occurrence of any of its word windows; no other block can produce a long factor.
The document is then greedily factorised against those blocks, and the long factors become its duplicate spans.

The index has two levels, because a fingerprint for every window would be larger than the corpus. Identical windows
have the same anchor, a short word sequence that they share with adjacent windows. Only windows whose anchor
occurs more than once are fingerprinted. Words and windows are compared by 64-bit hashes.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    concat_ws,
    first,
    inline,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wayfolk.llm import rlz
from wayfolk.llm.batches import configure_arrow_batch_size
from wayfolk.llm.columns import count_words
from wayfolk.sizing import get_shuffle_partitions

# An anchor with more runs than this is a hot key; its windows are distributed across all tasks to avoid skew.
_HOT_ANCHOR_THRESHOLD = 64


def remove_repeats(
    docs: DataFrame, window: int = 20, block_words: int = 128
) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) every sequence of ``window`` consecutive words that also occurs earlier.

    An earlier occurrence starts in a document with a smaller id, or at a lower position in the same document. Words
    are split on ASCII whitespace, and windows are matched against the original input. Each row produces doc_id;
    ``text``, with the whitespace around removed spans preserved; ``n_words`` and ``n_removed``; and ``spans``, the
    removed word ranges [start, end).

    Null, blank and short texts are returned unchanged. Rows with the same id are versions of one document, within
    which position determines what is earlier. Rows with a null id are excluded from matching and returned unchanged.
    Other columns are ignored, and empty input produces empty output. ``block_words`` affects how much reference text
    is shuffled, but not the result. Texts are never truncated. Ids must be integers.
    """
    if min(window, block_words) < 1:
        raise ValueError("Windows and blocks need at least one word")
    rows = configure_arrow_batch_size(docs).selectExpr(
        "bigint(doc_id) AS doc", "string(text) AS text"
    )
    # All steps reuse this shuffle of the texts. Its deterministic order ensures a retried task produces the same slices.
    texts = rows.where("doc IS NOT NULL").repartition("doc")
    block_refs = _find_reference_blocks(
        texts, _find_repeated_runs(texts, window), window, block_words
    )
    texts_with_refs = texts.join(
        _collect_reference_texts(texts, block_refs, window, block_words), "doc", "left"
    )
    parse_fn = partial(rlz.parse, window=window, block_words=block_words)
    null_id_rows = rows.where("doc IS NULL").select(
        "doc", "text", count_words(col("text")), lit(0), array()
    )
    return texts_with_refs.mapInArrow(
        parse_fn, from_arrow_schema(rlz.PARSED_SCHEMA)
    ).union(null_id_rows)


def _find_repeated_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's runs of windows whose anchor occurs more than once. Hot anchors get route 0."""
    schema = "anchor long, doc long, start long, stop long, crowded boolean"
    runs = _sort_partitions(texts).mapInArrow(
        partial(rlz.anchor_runs, window=window), schema
    )
    anchor_weight = F.sum(
        when(col("crowded"), _HOT_ANCHOR_THRESHOLD + 1).otherwise(1)
    ).over(Window.partitionBy("anchor"))
    repeated = runs.withColumn("weight", anchor_weight).where("weight > 1")
    route = when(col("weight") > _HOT_ANCHOR_THRESHOLD, 0).otherwise(F.hash("anchor"))
    return repeated.groupBy("doc").agg(
        collect_list(struct(route.alias("route"), "start", "stop")).alias("runs")
    )


def _find_reference_blocks(
    texts: DataFrame, runs: DataFrame, window: int, block_words: int
) -> DataFrame:
    """Pair each document with the blocks (source, block) that contain an earlier occurrence of one of its windows."""
    schema = "route int, doc long, start long, fingerprints array<long>, source long, block long"
    fingerprint_fn = partial(rlz.fingerprints, window=window, block_words=block_words)
    run_fingerprints = (
        _sort_partitions(texts.join(runs, "doc"))
        .mapInArrow(fingerprint_fn, schema)
        .repartition("route")
    )
    exploded = run_fingerprints.select(
        "*", posexplode_outer("fingerprints").alias("step", "fingerprint")
    )
    occurrences = exploded.withColumn("position", col("start") + col("step"))
    window_spec = Window.partitionBy("fingerprint", "route").orderBy("doc", "position")
    running_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_first_seen = occurrences.withColumns(
        {
            f"first_{name}": first(name).over(running_frame)
            for name in ("doc", "position")
        }
    )
    duplicates = with_first_seen.where(
        "source IS NOT NULL OR first_doc < doc OR first_position < position"
    ).selectExpr(
        "doc",
        "coalesce(source, first_doc) AS source",
        f"coalesce(block, first_position div {block_words}) AS block",
    )
    # Deduplicate with collect_set: Spark would optimise distinct() differently for its two consumers and run it twice.
    distinct_blocks = collect_set(struct("source", "block")).alias("wanted")
    return (
        duplicates.where("doc IS NOT NULL")
        .groupBy("doc")
        .agg(distinct_blocks)
        .select("doc", inline("wanted"))
    )


def _collect_reference_texts(
    texts: DataFrame, block_refs: DataFrame, window: int, block_words: int
) -> DataFrame:
    """Collect each document's reference block texts in corpus order. The join is salted to avoid skew on hot blocks."""
    salted_refs = block_refs.withColumn(
        "salt", F.hash("doc").bitwiseAND(_salt_mask(texts))
    )
    requests = salted_refs.groupBy("source").agg(
        collect_set(struct("block", "salt")).alias("requests")
    )
    sources = texts.withColumnRenamed("doc", "source").join(requests, "source")
    tokenised = sources.select(
        "source", "requests", regexp_extract_all("text", lit(r"\S+"), 0).alias("words")
    )
    block_slice = F.slice(
        "words", col("block") * block_words + 1, block_words + window - 1
    )
    blocks = tokenised.select("source", "words", inline("requests")).withColumn(
        "words", concat_ws(" ", block_slice)
    )
    doc_blocks = salted_refs.join(blocks, ["source", "block", "salt"])
    sorted_blocks = sort_array(collect_set(struct("source", "block", "words")))
    return doc_blocks.groupBy("doc").agg(sorted_blocks.alias("blocks"))


def _salt_mask(df: DataFrame) -> int:
    return 2 ** get_shuffle_partitions(df.sparkSession).bit_length() - 1


def _sort_partitions(texts: DataFrame) -> DataFrame:
    return texts.sortWithinPartitions("doc", "text")
