"""Tests for the perk database, merge idempotency, the redemption model and recommendations."""

import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest

from tests.comparing import (
    NO_BROADCASTS,
    assert_tables_equal,
    index_by_key,
    configured,
    run_duckdb_query,
    read_report,
    rows,
)
from tests.warehouses import (
    make_arrow_table,
    make_active_user_sessions,
    write_warehouse,
)
from wayfolk import Settings
from wayfolk.operators import perk_sheet, redemption
from wayfolk.operators.tribes import TRIBES
from wayfolk.plans import perks
from wayfolk.plans.user_metrics_sql import ACTIVE_USERS
from wayfolk.sources import Outputs, Warehouse
from wayfolk.sources.literals import create_literal_df

VALID_GRANTS_SQL = f"""
SELECT DISTINCT perk_grants.*, ifnull(cluster, -99) AS tribe, granted_at >= TIMESTAMP '2023-06-01' AS later
FROM perk_grants SEMI JOIN ({ACTIVE_USERS}) USING (user_id) LEFT JOIN tribe_labels USING (user_id)
WHERE granted_at IS NOT NULL AND perk_id IN (SELECT id FROM perks)
"""


def area_under_roc(outcomes, scores):
    positive_scores = scores[outcomes].to_numpy()
    negative_scores = scores[~outcomes].to_numpy()
    return (np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1) / 2


def test_standard_catalogue_has_four_perks_per_tribe_including_main_perk(spark):
    catalogue = index_by_key(
        perk_sheet.build_catalogue(perk_sheet.build_standard_sheet(spark)), "name"
    )
    assert Counter(perk["cluster"] for perk in catalogue.values()) == dict.fromkeys(
        TRIBES, 4
    )
    assert all(
        catalogue[tribe.main_perk]["cluster"] == cluster
        for cluster, tribe in TRIBES.items()
    )
    assert sorted(perk["perk_code"] for perk in catalogue.values()) == [
        f"PK{number}" for number in range(101, 121)
    ]
    assert {perk["category"] for perk in catalogue.values()} == set(
        perk_sheet.CATEGORIES
    )


def test_database_load_satisfies_constraints_and_reconciles_row_counts(
    spark, awkward_dir, tmp_path
):
    first_run_rows = rows(perks.perk_database_load(spark, awkward_dir, str(tmp_path)))
    assert (
        rows(perks.perk_database_load(spark, awkward_dir, str(tmp_path)))
        == first_run_rows
    )

    source = Warehouse(spark, awkward_dir)
    database = Outputs(spark, str(tmp_path)).released("perk_database")
    perks_df = database.table("perks").read()
    user_perks_df = database.table("user_perks").read()
    assert (
        perk_sheet.find_violations(perks_df, user_perks_df, source.users).count() == 0
    )
    assert (
        perks_df.count() + database.table("perk_quarantine").read().count()
        == source.perks.count()
    )
    reason_counts = Counter(
        row.reason
        for row in database.table("grant_quarantine").read().select("reason").collect()
    )
    assert set(reason_counts) == {
        "key_missing",
        "unknown_user",
        "unknown_perk",
        "rejected_perk",
    }
    assert (
        sum(row[-1] for row in first_run_rows) + reason_counts.total()
        == source.perk_grants.count()
    )


def test_repeated_perk_merge_preserves_rows_and_timestamps(
    spark, awkward_dir, tmp_path
):
    first_run_df = perks.user_perks_merge(spark, awkward_dir, str(tmp_path))
    rerun_df = perks.user_perks_merge(
        spark, awkward_dir, str(tmp_path), Settings(as_of=date(2024, 1, 1))
    )
    assert_tables_equal(rerun_df, first_run_df.replace("inserted", "confirmed"))
    user_perks_table = (
        Outputs(spark, str(tmp_path))
        .within("held_perks")
        .keyed("user_perks", "user_id", "perk_id")
    )
    assert_tables_equal(user_perks_table.read(), first_run_df.drop("merge_action"))


def test_redemption_model_meets_baseline_auc_on_holdout_grants(
    spark, sample_dir, tmp_path
):
    predictions = (
        perks.perk_redemption_model(spark, sample_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    grants = run_duckdb_query(sample_dir, VALID_GRANTS_SQL).to_pandas()
    holdout = grants[grants.later].merge(
        predictions, how="outer", validate="many_to_one", indicator=True
    )
    assert (
        set(holdout["_merge"]) == {"both"} and holdout.probability.between(0, 1).all()
    )

    training = grants[~grants.later].dropna().astype({"redeemed": float})
    rates = training.groupby(["perk_id", "tribe"]).redeemed.mean().rename("rate")
    evaluation = holdout.dropna().join(rates, ["perk_id", "tribe"])
    model_auc = area_under_roc(evaluation.redeemed.astype(bool), evaluation.probability)
    baseline_auc = area_under_roc(
        evaluation.redeemed.astype(bool),
        evaluation.rate.fillna(training.redeemed.mean()),
    )
    assert model_auc >= baseline_auc
    reported_auc = (
        read_report(tmp_path, "redemption_quality")
        .set_index("predictor")
        .area_under_roc.to_dict()
    )
    assert reported_auc == pytest.approx(
        {"model": model_auc, "baseline": baseline_auc}, abs=1e-3
    )


def write_preferences_warehouse(folder, holdout_outcome):
    """Write a warehouse where, before June, tribe 0 redeems only perk 1 and tribe 1 only perk 2.

    Users with IDs of 100 or higher have no grants before June.
    """
    rng = random.Random(0)
    user_ids = range(104)
    march = datetime(2023, 3, 1)
    grants = [
        {
            "user_id": user_id,
            "perk_id": perk_id,
            "granted_at": march,
            "redeemed": perk_id == 1 + user_id % 2,
        }
        for user_id in range(100)
        for perk_id in rng.sample([1, 2, 3, 4], 3)
    ]
    grants.append(
        {
            "user_id": 102,
            "perk_id": 1,
            "granted_at": datetime(2023, 6, 1),
            "redeemed": holdout_outcome,
        }
    )
    return write_warehouse(
        folder,
        users=[{"user_id": user_id} for user_id in user_ids],
        sessions=[
            row for user_id in user_ids for row in make_active_user_sessions(user_id)
        ],
        tribe_labels=[
            {"user_id": user_id, "cluster": user_id % 2} for user_id in user_ids
        ],
        perks=[
            {"id": n, "name": "Perk", "status": "Inactive" if n == 4 else "Active"}
            for n in (1, 2, 3, 4)
        ],
        perk_grants=grants,
    )


def test_holdout_outcomes_do_not_leak_into_predictions(spark, tmp_path):
    redeemed_dir, unredeemed_dir = (
        write_preferences_warehouse(tmp_path / str(outcome), outcome)
        for outcome in (True, False)
    )
    assert_tables_equal(
        perks.perk_redemption_model(spark, redeemed_dir),
        perks.perk_redemption_model(spark, unredeemed_dir),
    )


def test_recommendations_follow_tribe_preferences_and_exclude_granted_or_inactive_perks(
    spark, tmp_path
):
    data_dir = write_preferences_warehouse(tmp_path, None)
    recommendations = (
        perks.perk_recommendations(spark, data_dir, per_user=2).toArrow().to_pandas()
    )
    ranked = (
        recommendations.sort_values("perk_rank").groupby("user_id").perk_id.agg(list)
    )
    assert (ranked[100][0], ranked[101][0], len(ranked[100]), sorted(ranked[102])) == (
        1,
        2,
        2,
        [2, 3],
    )
    assert recommendations.merge(
        run_duckdb_query(data_dir, "FROM perk_grants").to_pandas()
    ).empty
    assert 4 not in set(recommendations.perk_id)


def test_recommendations_include_unlabelled_users_and_never_granted_perks(
    spark, tmp_path
):
    data_dir = write_warehouse(
        tmp_path,
        users=[{"user_id": 1}, {"user_id": 2}],
        sessions=make_active_user_sessions(1) + make_active_user_sessions(2),
        tribe_labels=[{"user_id": 1, "cluster": 0}],
        perks=[
            {"id": perk_id, "name": "Perk", "status": "Active"} for perk_id in (5, 6)
        ],
        perk_grants=[{"user_id": 1, "perk_id": 5, "redeemed": True}],
    )
    assert rows(perks.perk_recommendations(spark, data_dir)["user_id", "perk_id"]) == [
        (1, 6),
        (2, 5),
        (2, 6),
    ]


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS])
def test_recommends_top_ranked_perks_not_already_granted(spark, settings):
    rng = random.Random(1)
    tribe_by_user = {
        user_id: rng.choice(["0", "0", "1", "none", "7"]) for user_id in range(60)
    }
    tribe_by_perk = {perk_id: rng.choice([0, 1, None]) for perk_id in range(9)}
    observed_pairs = [
        (perk_id, tribe)
        for perk_id in range(11)
        for tribe in ("0", "1", "none")
        if rng.random() < 0.5
    ]
    offsets = {pair: rng.choice([-1.0, 0.0, 0.5]) for pair in observed_pairs}
    grants = [
        (rng.choice([None, 99, *range(30)]), rng.choice([None, *range(11)]))
        for _ in range(200)
    ]

    expected = []
    for user_id, tribe in tribe_by_user.items():
        candidates = sorted(
            (-offsets.get((perk, tribe), 0), perk)
            for perk in tribe_by_perk
            if (user_id, perk) not in grants
        )
        expected += [
            (user_id, perk_id, rank)
            for rank, (_, perk_id) in enumerate(candidates[:3], start=1)
        ]

    model_rows = [(*pair, 0.5, offset) for pair, offset in offsets.items()]
    model = redemption.RedemptionModel(
        "0D",
        create_literal_df(
            spark,
            model_rows,
            "perk_id bigint, tribe string, rate double, offset double",
        ),
        0.5,
    )
    users_df = create_literal_df(
        spark, tribe_by_user.items(), "user_id bigint, tribe string"
    )
    perks_df = spark.createDataFrame(
        make_arrow_table(
            "perks", [{"id": n, "cluster": tribe} for n, tribe in tribe_by_perk.items()]
        )
    )
    grants_df = create_literal_df(spark, grants, "user_id bigint, perk_id bigint")
    with configured(spark, settings):
        recommendations_df = redemption.recommend_perks(
            model,
            users_df,
            redemption.build_perk_features(perks_df),
            grants_df,
            per_user=3,
        )
        assert rows(recommendations_df.drop("probability")) == sorted(expected)


def test_model_and_recommendation_jobs_handle_edge_case_grants(spark, awkward_dir):
    expected = run_duckdb_query(
        awkward_dir,
        f"SELECT DISTINCT user_id, perk_id FROM ({VALID_GRANTS_SQL}) WHERE later",
    )
    predictions_df = perks.perk_redemption_model(spark, awkward_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    assert_tables_equal(predictions_df.drop("probability"), expected)
    recommendations = (
        perks.perk_recommendations(spark, awkward_dir).toArrow().to_pandas()
    )
    assert (
        len(recommendations)
        and not recommendations.duplicated(["user_id", "perk_rank"]).any()
    )
