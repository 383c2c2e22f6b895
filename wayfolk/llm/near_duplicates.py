"""Grouping documents whose word shingles are nearly the same.

1. Each document gets a one-permutation MinHash signature, whose bands put it into buckets.
   Documents with equal sets are linked at once, and one of them stands for all.
2. Each bucket proposes a star of candidates, from its smallest id to every other member. So a bucket
   costs one pair per member, however large it is. Candidates are confirmed on their full sets.
3. A star misses a link between two members that are both unlike its hub. Members of buckets that still span
   several classes are therefore bucketed again, by their rarest shingles, which loses no similar pair and drops
   those that merely share boilerplate. Further stars are drawn there until no link is possible any more.

Shingles are compared by 64-bit hashes.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from wayfolk.functions.formulas import to_named_columns
from wayfolk.llm.batches import configure_arrow_batch_size
from wayfolk.llm.columns import pack_columns, unpack_columns
from wayfolk.llm.components import connected_components
from wayfolk.llm.minhash import Banding, build_shingle_sets, compute_signatures
from wayfolk.llm.words import offsets, slice_batches
from wayfolk.operators.joins import lookup_join
from wayfolk.sources.scratch import materialize

# A band is as long as it can be while sets right at the threshold still agree in it this often.
_BAND_AGREEMENT = 0.3
_LONGEST_BAND = 16
# Each further pass draws this many times more stars per bucket, so the passes are few however large it is.
_HUB_GROWTH = 8


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    Words are runs between ASCII white space, with A to Z lower-cased. Documents are linked if the Jaccard
    similarity of their shingle sets reaches ``threshold``. ``component_id`` is the smallest id that links
    lead to, and that document is ``kept``. A pair right at the threshold shares no bucket at about ``miss_rate``,
    or more often if it has only a handful of shingles. Texts of any length are compared whole. Ids are integers.

    A null or blank text is linked with nothing, and a text shorter than a shingle is one shingle. Rows that
    share an id are one document, linked through any of its texts. A row without an id is linked with nothing,
    has no component and is kept. Other columns are ignored, and no rows give no rows.
    """
    sizes, classes = _cluster_documents(docs, shingle_words, threshold, miss_rate)
    return _with_component_id(sizes, classes).selectExpr(
        "doc AS doc_id",
        "size AS n_shingles",
        "class AS component_id",
        "doc <=> class AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """The rows that ``near_duplicate_classes`` keeps, with all their columns. Rows equal in id and text stay once."""
    _, classes = _cluster_documents(docs, shingle_words, threshold, miss_rate)
    rows = pack_columns(docs, node=col("doc_id").cast("long"), content=xxhash64("text"))
    kept = rows.where("node IS NOT NULL").join(
        classes.select("node"), "node", "left_anti"
    )
    repeat = row_number().over(
        Window.partitionBy("node", "content").orderBy(xxhash64(to_json("row")))
    )
    once = kept.withColumn("repeat", repeat).where("repeat = 1")
    return unpack_columns(once).union(docs.where(col("doc_id").isNull()))


def _cluster_documents(
    docs: DataFrame, width: int, threshold: float, miss_rate: float
) -> tuple[DataFrame, DataFrame]:
    """Each row's set size, and the class of every document that isn't the first of its class."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs at least one word"
        )
    least = Fraction(threshold).limit_denominator(10_000)
    rows = math.log(_BAND_AGREEMENT, threshold) if threshold < 1 else _LONGEST_BAND
    banding = Banding.ensuring(
        threshold, miss_rate, min(max(int(rows), 1), _LONGEST_BAND)
    )

    texts = configure_arrow_batch_size(docs).selectExpr(
        "bigint(doc_id) AS doc", "string(text) AS text"
    )
    sketch = partial(_compute_sketches, width=width, banding=banding)
    sketches = materialize(
        texts.mapInArrow(
            sketch, "doc long, size long, digest binary, buckets array<long>"
        )
    )
    originals, copies = _split_exact_duplicates(
        sketches.where("doc IS NOT NULL AND size > 0")
    )
    stars = _band_stars(originals)

    compared = (
        texts.where("doc IS NOT NULL")
        .join(stars.select("doc").distinct(), "doc", "left_semi")
        .distinct()
    )
    sets = materialize(
        compared.mapInArrow(
            partial(_shingle_batches, width=width), "doc long, shingles array<long>"
        )
    )
    links = _verify_candidate_pairs(stars.where("doc != hub"), sets, least)
    classes = connected_components(copies.union(links))

    spokes = materialize(
        _with_component_id(stars.where("doc != hub").drop("hub"), classes)
    )
    undecided = (
        lookup_join(
            spokes,
            _aggregate_multi_component_buckets(spokes),
            "bucket",
            spread_by="doc",
        )
        .select("doc", "class")
        .distinct()
    )
    members = _build_prefix_buckets(sets.join(undecided, "doc"), least)
    return sketches.select("doc", "size"), _merge_bucket_components(
        members, classes, sets, least
    )


def _split_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first document with each set, and the links to it from the others."""
    summary = (
        F.min("doc").alias("doc"),
        count("*").alias("holders"),
        any_value("buckets").alias("buckets"),
    )
    originals = materialize(sketches.groupBy("digest").agg(*summary))
    copied = originals.where("holders > 1").selectExpr("digest", "doc AS hub")
    return originals, lookup_join(
        sketches.select("digest", "doc"), copied, "digest", spread_by="doc"
    ).select("doc", "hub")


def _band_stars(originals: DataFrame) -> DataFrame:
    """The members of all buckets with more than one, each with its bucket's hub."""
    members = originals.select("doc", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("doc").alias("hub"), count("*").alias("members")
    )
    hubs = materialize(buckets.where("members > 1").drop("members"))
    return materialize(lookup_join(members, hubs, "bucket", spread_by="doc"))


def _verify_candidate_pairs(
    candidates: DataFrame, sets: DataFrame, least: Fraction
) -> DataFrame:
    """The distinct pairs (doc, hub) whose full sets are similar enough."""
    pairs = materialize(candidates.select("doc", "hub").distinct())
    hub_sets = sets.selectExpr("doc AS hub", "shingles AS hub_shingles")
    both = lookup_join(
        pairs.join(sets, "doc"), hub_sets, "hub", spread_by="doc", keys_from=pairs
    )
    shared = size(array_intersect("shingles", "hub_shingles")).cast("long")
    sizes = size("shingles").cast("long") + size("hub_shingles")
    return both.where(
        shared * (least.numerator + least.denominator) >= sizes * least.numerator
    ).select("doc", "hub")


def _build_prefix_buckets(sets: DataFrame, least: Fraction) -> DataFrame:
    """Put each document into a bucket for every shingle that could be the rarest it shares with a similar one.

    Only shingles held by several classes can link classes. If a given one is the rarest shared, the overlap is at
    most the number from it onwards, which limits the partner's size to ``reach``.
    """
    sized = sets.select("doc", "class", size("shingles").alias("size"), "shingles")
    held = materialize(
        sized.select("doc", "class", "size", explode("shingles").alias("bucket"))
    )
    shared = lookup_join(
        held,
        _aggregate_multi_component_buckets(held, count("*").alias("holders")),
        "bucket",
        spread_by="doc",
    )
    commonest_first = Window.partitionBy("doc", "size").orderBy(
        desc("holders"), desc("bucket")
    )
    ranked = shared.withColumn(
        "overlap", dense_rank().over(commonest_first).cast("long")
    )
    needed, whole = least.numerator, least.denominator
    return ranked.where(f"overlap * {whole} >= size * {needed}L").selectExpr(
        "bucket",
        "doc",
        "class",
        "size",
        f"overlap * {needed + whole} div {needed} - size AS reach",
    )


def _merge_bucket_components(
    members: DataFrame, classes: DataFrame, sets: DataFrame, least: Fraction
) -> DataFrame:
    """Draw stars from some members of each bucket, which then leave it, until no bucket can link classes."""
    hubs_at_once = _HUB_GROWTH
    while not (members := _filter_linkable_members(members)).isEmpty():
        hubs = _select_hubs(members, hubs_at_once)
        centres = hubs.selectExpr(
            "bucket", "doc AS hub", "struct(class, size, reach) AS centre"
        )
        stars = lookup_join(members, centres, "bucket", spread_by="doc")
        possible = stars.where(
            "class != centre.class AND size <= centre.reach AND centre.size <= reach"
        )
        classes = connected_components(
            classes.union(_verify_candidate_pairs(possible, sets, least))
        )
        others = members.join(hubs, ["bucket", "doc", "size"], "left_anti")
        members = _with_component_id(
            others.select("bucket", "doc", "size", "reach"), classes
        )
        hubs_at_once *= _HUB_GROWTH
    return classes


def _select_hubs(members: DataFrame, most: int) -> DataFrame:
    """Deal each bucket's outsiders into ``most`` lanes, and take from each lane the one that could link most widely.

    The largest class gets one lane. Its members need no stars of their own once every outsider has had one.
    """
    lane = (
        when(col("class") == col("largest"), None)
        .when(col("outsiders") <= most, col("doc"))
        .otherwise(pmod(xxhash64("doc"), lit(most)))
    )
    best = F.max(struct(expr("reach - size"), "doc", "class", "size", "reach")).alias(
        "best"
    )
    lanes = members.groupBy("bucket", lane).agg(best)
    return materialize(
        lanes.select("bucket", "best.doc", "best.class", "best.size", "best.reach")
    )


def _filter_linkable_members(members: DataFrame) -> DataFrame:
    """The members whose bucket holds another class, and a set of a size that suits theirs.

    Each gets its bucket's ``largest`` class and the number of ``outsiders``, the members of all others.
    """
    members = materialize(members)
    per_class = members.groupBy("bucket", "class").agg(
        *to_named_columns(
            {"members": "count(*)", "smallest": "min(size)", "farthest": "max(reach)"}
        )
    )
    totals = {
        "largest": "max_by(class, (members, class))",
        "outsiders": "sum(members) - max(members)",
        "smallest": "min(smallest)",
        "farthest": "max(farthest)",
    }
    buckets = materialize(
        per_class.groupBy("bucket")
        .agg(*to_named_columns(totals))
        .where("outsiders > 0")
    )
    compared = lookup_join(members, buckets, "bucket", spread_by="doc")
    return materialize(
        compared.where("smallest <= reach AND size <= farthest").drop(
            "smallest", "farthest"
        )
    )


def _aggregate_multi_component_buckets(
    members: DataFrame, *totals: Column
) -> DataFrame:
    """The buckets that hold more than one class, with some totals of their members."""
    buckets = members.groupBy("bucket").agg(
        (F.min("class") != F.max("class")).alias("mixed"), *totals
    )
    return materialize(buckets.where("mixed").drop("mixed"))


def _with_component_id(rows: DataFrame, classes: DataFrame) -> DataFrame:
    parents = classes.withColumnRenamed("node", "doc")
    return (
        rows.join(parents, "doc", "left")
        .withColumn("class", coalesce("parent", "doc"))
        .drop("parent")
    )


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], width: int, banding: Banding
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sets = build_shingle_sets(batch["text"], width)
        sizes = np.array([len(own) for own in sets])
        digests = [hashlib.sha256(own).digest()[:16] for own in sets]
        buckets = _to_list_array(
            banding.buckets(compute_signatures(sets, banding.size))
        )
        yield pa.record_batch(
            {"doc": batch["doc"], "size": sizes, "digest": digests, "buckets": buckets}
        )


def _shingle_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "shingles": _to_list_array(build_shingle_sets(batch["text"], width)),
            }
        )


def _to_list_array(rows: Iterable[np.ndarray]) -> pa.Array:
    bounds = offsets([len(row) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, np.concatenate(rows).view(np.int64))
