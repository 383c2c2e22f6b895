"""Resample a corpus so that each source contributes a target proportion of the words.

Each source gets a target word count, which determines the expected number of copies of its documents. Systematic
sampling converts these to integer counts: take the cumulative sum of the expectations, add one random offset per
source, and sample a document once for every integer its interval crosses. Documents are sorted by size, so a
source deviates from its target by less than the size of its largest document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
    struct,
    when,
)

from wayfolk.functions.draws import seeded_hash
from wayfolk.llm.columns import count_words, pack_columns, row_key, unpack_columns
from wayfolk.llm.running_totals import with_exclusive_prefix_sum
from wayfolk.operators.joins import lookup_join
from wayfolk.operators.ordering import with_row_number
from wayfolk.sources.literals import create_literal_df
from wayfolk.sources.scratch import materialize

# Expected copy counts are stored as fixed-point integers, so their sum is exact in any order.
_FIXED_POINT_SCALE = 2**26

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    most_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies to sample for each row of ``docs`` (doc_id, text, source).

    Returns one row per input row: doc_id, size in words, source_size, the source's target, copies, and the join
    ``key`` used by ``apply_mix``. The result is deterministic and independent of partitioning.

    A null source is treated as a separate source. Null or blank texts have size 0 and are never sampled. Rows with
    duplicate or null ids are counted individually, and ties in size are broken by a seeded hash. Other columns are
    ignored, and empty input produces empty output. Texts are never truncated.

    Args:
        weights: a mapping from source to weight, defaulting to 0 for unlisted sources; or a sequence of weights
            assigned round-robin to the sources, sorted by code point with null last.
        scale: the output word count as a multiple of the corpus word count.
        most_copies: caps each target at this multiple of its source's size; the excess is redistributed by weight.
    """
    # Wrap the source in a struct, which is never null, so the null source joins and groups like any other.
    source_key = struct(
        col("source").isNull().alias("is_null"),
        col("source").cast("string").alias("name"),
    )
    size_cols = (
        source_key.alias("origin"),
        row_key("text", "source").alias("key"),
        count_words(col("text")).alias("size"),
    )
    doc_sizes = materialize(docs.select("doc_id", *size_cols))
    sources = _with_weights(
        materialize(
            doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
        ),
        weights,
    )
    targets = materialize(
        _compute_source_targets(materialize(sources), scale, most_copies)
    )

    expected_copies = expr(
        f"if(size > 0, CAST(round(target / source_size * {_FIXED_POINT_SCALE}) AS long), 0)"
    )
    rows = lookup_join(doc_sizes, targets, "origin", spread_by="key")
    rows = rows.withColumns(
        {"expected": expected_copies, "draw": expr(seeded_hash(seed, "key"))}
    )
    prefix_sums = materialize(
        with_exclusive_prefix_sum(
            rows, ["origin", "size", "draw"], "expected", "before"
        )
    )

    offset = expr(f"pmod({seeded_hash(seed, 'origin')}, {_FIXED_POINT_SCALE})")
    shifts = materialize(
        prefix_sums.groupBy("origin").agg((offset - F.min("before")).alias("shift"))
    )
    return lookup_join(prefix_sums, shifts, "origin", spread_by="key").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        f"(shift + before + expected) div {_FIXED_POINT_SCALE} - (shift + before) div {_FIXED_POINT_SCALE} AS copies",
        "key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row according to ``plan``, adding or replacing a 1-based ``copy`` column.

    Rows with the same id, text and source are interchangeable, and their copies are numbered in one sequence.
    """
    copy_counts = (
        plan.groupBy("key").agg(F.sum("copies").alias("copies")).where("copies > 0")
    )
    rows = (
        pack_columns(docs, key=row_key("text", "source"))
        .dropDuplicates(["key"])
        .join(copy_counts, "key")
    )
    return unpack_columns(rows, copy=explode(sequence(lit(1), "copies")))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_lookup = create_literal_df(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        joined = sources.join(
            broadcast(weight_lookup), col("origin.name").eqNullSafe(col("name")), "left"
        )
        return joined.drop("name").fillna({"weight": 0})
    weight_array = lit([float(weight) for weight in weights])
    numbered = with_row_number(sources, ["origin"], "turn")
    return numbered.withColumn(
        "weight", weight_array[(col("turn") - 1) % len(weights)]
    ).drop("turn")


def _compute_source_targets(
    sources: DataFrame, scale: float, most_copies: int
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the rest."""
    cap = col("source_size") * most_copies
    rate = 0.0
    while True:
        is_capped = col("weight") * rate >= cap
        totals = (
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        )
        total_words, capped_words, uncapped_weight = (
            total or 0 for total in sources.agg(*totals).first()
        )
        next_rate = (
            (scale * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return sources.withColumn("target", least(col("weight") * rate, cap)).drop(
                "weight"
            )
        rate = next_rate
