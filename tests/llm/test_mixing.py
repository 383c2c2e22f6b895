"""Test source mixing against hand-computed targets and the guarantees of systematic sampling."""

import random
from itertools import accumulate

import pytest

from tests.comparing import NO_BROADCASTS, assert_tables_equal, configured, rows
from tests.llm.corpora import with_conflicting_columns, frame
from wayfolk.llm.jobs import source_mix
from wayfolk.llm.mixing import apply_mix, plan_mix
from wayfolk.llm.running_totals import with_exclusive_prefix_sum

NO_BROADCAST_OR_COALESCE = NO_BROADCASTS | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}


def documents(spark, sizes_and_sources):
    return frame(
        spark,
        "documents",
        [
            (n, "w " * size, None, source)
            for n, (size, source) in enumerate(sizes_and_sources)
        ],
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    """Sources B, a, é and null split a 1500-word budget with weights 5, 2, 1 and 5.

    Source B reaches its cap immediately; source a reaches its cap once B's excess is redistributed.
    """
    docs = documents(spark, [(50, "B"), (150, "a"), (300, "é"), (500, None)])
    targets = [
        target
        for _, target in rows(plan_mix(docs, (5, 2, 1), scale=1.5)["doc_id", "target"])
    ]
    assert targets == pytest.approx([100, 300, 1100 / 6, 5500 / 6])
    named_weights_plan = plan_mix(docs, {"a": 1, None: 3, "absent": 9}, scale=9)
    assert rows(named_weights_plan["doc_id", "target", "copies"]) == [
        (0, 0, 0),
        (1, 300, 2),
        (2, 0, 0),
        (3, 1000, 2),
    ]


def test_sampling_error_per_source_is_below_max_document_size(spark, sample_dir):
    mix = source_mix(spark, sample_dir).toArrow().to_pandas()
    sources = (
        mix.groupby(["source_size", "target"])
        .agg(taken=("taken", "sum"), largest=("size", "max"))
        .reset_index()
    )
    assert len(mix) == 1000 and (mix.taken <= 2 * mix["size"]).all()
    assert ((mix.copies - mix.target / mix.source_size).abs() < 1).all()
    assert ((sources.taken - sources.target).abs() < sources.largest).all()
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())


def test_plan_depends_on_seed_but_not_partitioning(spark):
    rng = random.Random(0)
    docs = documents(
        spark, [(rng.choice([1, 5, 5, 40]), rng.choice("aaaaaabc")) for _ in range(600)]
    )
    plan = plan_mix(docs, (1,), scale=0.5).drop("key")
    with configured(spark, NO_BROADCAST_OR_COALESCE):
        assert_tables_equal(
            plan_mix(docs.repartition(7, "text"), (1,), scale=0.5).drop("key"), plan
        )
    assert rows(plan_mix(docs, (1,), scale=0.5, seed=1).drop("key")) != rows(plan)


def test_edge_case_rows_are_sampled_as_planned(spark):
    edge_cases = [
        (1, None, None, "blank"),
        (2, " \n", None, None),
        (3, "a b"),
        (3, "a b"),
        (3, "c"),
        (None, "w " * 100_000),
    ]
    docs = with_conflicting_columns(
        frame(spark, "documents", edge_cases), "copy", "copies", "target"
    )
    plan = plan_mix(docs, (1,), scale=2)
    plan_rows = rows(plan["doc_id", "size", "copies"])
    assert plan_rows == [
        (None, 100_000, 2),
        (1, 0, 0),
        (2, 0, 0),
        (3, 1, 2),
        (3, 2, 2),
        (3, 2, 2),
    ]
    mixed_df = apply_mix(docs, plan)
    assert set(mixed_df.columns) == set(docs.columns)
    assert rows(mixed_df.selectExpr("length(text)", "copy", "target")) == [
        (length, copy, "extra")
        for length, copies in ((1, 2), (3, 4), (200_000, 2))
        for copy in range(1, copies + 1)
    ]


def test_running_totals_span_partitions(spark):
    with configured(spark, NO_BROADCAST_OR_COALESCE):
        result_df = with_exclusive_prefix_sum(
            spark.range(999).selectExpr("id", "id % 7 AS amount"),
            ["id"],
            "amount",
            "before",
        )
        assert [prefix_sum for *_, prefix_sum in rows(result_df)] == list(
            accumulate((n % 7 for n in range(998)), initial=0)
        )
