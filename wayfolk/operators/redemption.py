"""Predict the probability that a user redeems a perk, using a model trained on historical grants."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, inline, struct

from wayfolk.functions.dates import midnight_literal
from wayfolk.functions.formulas import (
    double,
    to_named_columns,
    divide_or_null,
    with_formulas,
)
from wayfolk.operators.joins import lookup_join
from wayfolk.operators.perk_sheet import APPLIES_TO
from wayfolk.operators.points import coordinate_columns, with_coordinates
from wayfolk.operators.scaling import Scaler
from wayfolk.sources.scratch import checkpoint, materialize

REGULARISATION = 0.01
# Prior precision for each offset. At about 50 grants, an offset is shrunk to half its unpenalised estimate.
SHRINKAGE = 10
# Number of score bins used to compute the area under the ROC curve.
SCORE_BINS = 10_000

# Regression features used in addition to the user's z-scores.
_REGRESSION_TERMS = (
    "double(tribe <=> meant_for)",
    "double(tribe = 'none')",
    *(f"for_{flag}" for flag in APPLIES_TO),
    "for_flights * prefers_flights_axis",
    "for_hotels * prefers_hotels_axis",
    "for_extra_promotional * discount_responsiveness_axis",
)


def build_user_features(
    features: DataFrame, scaler: Scaler, labels: DataFrame
) -> DataFrame:
    """Build the user features: z-scores and tribe. Unlabelled users are assigned the tribe ``none``."""
    labelled_df = with_coordinates(features, scaler).join(labels, "user_id", "left")
    return labelled_df.selectExpr(
        "user_id",
        "coalesce(string(cluster), 'none') AS tribe",
        *coordinate_columns(scaler),
    )


def build_perk_features(perks: DataFrame) -> DataFrame:
    """Build the perk features: target tribe and applicability flags."""
    flag_exprs = (f"double({flag} IS TRUE) AS for_{flag}" for flag in APPLIES_TO)
    return perks.selectExpr(
        "id AS perk_id", "string(cluster) AS meant_for", *flag_exprs
    )


def build_examples(
    grants: DataFrame, user_features: DataFrame, perk_features: DataFrame
) -> DataFrame:
    """Join distinct grants to their user and perk features, dropping unmatched grants."""
    joined_df = lookup_join(
        grants.distinct(),
        user_features,
        "user_id",
        spread_by="granted_at",
        keys_from=grants,
    )
    return checkpoint(
        lookup_join(
            joined_df, perk_features, "perk_id", spread_by="user_id", keys_from=grants
        )
    )


def split_by_time(
    grant_examples: DataFrame, test_start_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split grants into train (before ``test_start_date``) and test sets. Undated grants are dropped."""
    cutoff = midnight_literal(test_start_date)
    return grant_examples.where(f"granted_at < {cutoff}"), grant_examples.where(
        f"granted_at >= {cutoff}"
    )


@dataclass(frozen=True)
class RedemptionModel:
    """Logistic regression on user and perk features, plus an offset per (perk, tribe) pair.

    The offsets are fitted to the regression residuals and shrunk toward 0 for pairs with few grants. They are
    stored in a DataFrame to scale to any number of perks, so prediction needs only a join and a SQL expression.
    """

    log_odds: str
    offsets: DataFrame
    overall_rate: float

    @classmethod
    def fit(cls, grant_examples: DataFrame, scaler: Scaler) -> "RedemptionModel":
        """Fit the model on grants with a known outcome."""
        train_df = grant_examples.where("redeemed IS NOT NULL").withColumn(
            "label", expr("double(redeemed)")
        )
        ((num_positive, num_negative),) = train_df.selectExpr(
            "count_if(redeemed)", "count_if(NOT redeemed)"
        ).collect()
        if num_positive and num_negative:
            log_odds = _fit_logistic_regression(
                train_df, [*coordinate_columns(scaler), *_REGRESSION_TERMS]
            )
        else:
            log_odds = f"ln({num_positive + 1} / {num_negative + 1})"
        return cls(
            log_odds,
            materialize(_fit_offsets(train_df, log_odds)),
            num_positive / max(num_positive + num_negative, 1),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the redemption ``probability`` and a ``baseline``, the training redemption rate per perk and tribe."""
        return lookup_join(
            pairs, self.offsets, ["perk_id", "tribe"], "left", spread_by="user_id"
        ).selectExpr(
            *pairs.columns,
            f"{_sigmoid(f'{self.log_odds} + coalesce(offset, 0D)')} AS probability",
            f"coalesce(rate, {double(self.overall_rate)}) AS baseline",
        )


def quality(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and Brier score for the model and the baseline on grants with a known outcome."""
    scores = predictions.where("redeemed IS NOT NULL").selectExpr(
        "redeemed",
        "stack(2, 'model', probability, 'baseline', baseline) AS (predictor, score)",
    )
    agg_exprs = {
        "hits": "count_if(redeemed)",
        "misses": "count_if(NOT redeemed)",
        "squared_error": "sum(pow(score - double(redeemed), 2))",
    }
    bins = scores.groupBy("predictor", expr(f"floor(score * {SCORE_BINS}) AS bin")).agg(
        *to_named_columns(agg_exprs)
    )
    cumulative_negatives = {
        "outranked": "sum(misses) OVER (PARTITION BY predictor ORDER BY bin) - misses / 2"
    }
    metric_exprs = {
        "grants": "sum(hits + misses)",
        "area_under_roc": divide_or_null(
            "sum(hits * outranked)", "double(sum(hits)) * sum(misses)"
        ),
        "brier_score": "sum(squared_error) / sum(hits + misses)",
    }
    return (
        with_formulas(bins, cumulative_negatives)
        .groupBy("predictor")
        .agg(*to_named_columns(metric_exprs))
    )


def recommend_perks(
    model: RedemptionModel,
    users: DataFrame,
    perks: DataFrame,
    grants: DataFrame,
    per_user: int,
) -> DataFrame:
    """Return the top-scoring perks each user does not hold. ``perks`` is a small, manually maintained table."""
    # Join each user's held perks (at most one entry per perk) before exploding into candidate rows.
    # The candidates are then scored and ranked within their existing partitions.
    catalogue_grants = lookup_join(
        grants, perks.select("perk_id"), "perk_id", "left_semi", spread_by="user_id"
    )
    held_perks = catalogue_grants.groupBy("user_id").agg(
        expr("collect_set(perk_id) AS held_perks")
    )
    catalogue_array = perks.agg(collect_list(struct("*"))).scalar()
    users_with_catalogue = users.join(held_perks, "user_id", "left").withColumn(
        "menu", catalogue_array
    )
    candidates = users_with_catalogue.select("*", inline("menu")).drop("menu")
    eligible_df = candidates.where(
        "array_contains(held_perks, perk_id) IS NOT TRUE"
    ).drop("held_perks")
    predictions = model.predict(eligible_df).select("user_id", "perk_id", "probability")
    rank_expr = (
        "row_number() OVER (PARTITION BY user_id ORDER BY probability DESC, perk_id)"
    )
    return with_formulas(predictions, {"perk_rank": rank_expr}).where(
        f"perk_rank <= {per_user}"
    )


def summarise_redemptions(
    grants: DataFrame, users: DataFrame, labels: DataFrame, perks: DataFrame
) -> DataFrame:
    """Aggregate redemptions and costs by perk and holder tribe. Unlabelled holders form one group.

    Grants to known users are deduplicated by (user, perk). A pair counts as redeemed if any of its grants was.
    """
    user_perks = grants.groupBy("user_id", "perk_id").agg(
        expr("bool_or(redeemed) AS redeemed")
    )
    labelled_df = user_perks.join(users, "user_id", "left_semi").join(
        labels, "user_id", "left"
    )
    agg_exprs = {
        "holders": "count(*)",
        "known_outcomes": "count(redeemed)",
        "redeemers": "count_if(redeemed)",
    }
    perk_lookup = perks.selectExpr(
        "id AS perk_id", "cluster AS meant_for", "cost_to_agency"
    )
    return (
        labelled_df.groupBy("perk_id", "cluster")
        .agg(*to_named_columns(agg_exprs))
        .join(perk_lookup, "perk_id")
        .selectExpr(
            "perk_id",
            "cluster",
            "(cluster = meant_for) IS TRUE AS own_tribe",
            *agg_exprs,
            f"{divide_or_null('redeemers', 'known_outcomes')} AS redemption_rate",
            "double(holders * cost_to_agency) AS cost_usd",
            f"{divide_or_null('cost_usd', 'redeemers')} AS cost_per_redeemer",
        )
    )


def _sigmoid(log_odds: str) -> str:
    return f"(1D / (1D + exp(-({log_odds}))))"


def _fit_logistic_regression(train_df: DataFrame, terms: Sequence[str]) -> str:
    vectors = train_df.select(
        "label", array_to_vector(expr(f"array({', '.join(terms)})")).alias("features")
    )
    model = LogisticRegression(regParam=REGULARISATION, tol=1e-4).fit(vectors)
    weighted_terms = (
        f"{double(weight)} * {term}"
        for weight, term in zip(model.coefficients.toArray(), terms)
    )
    return " + ".join([double(model.intercept), *weighted_terms])


def _fit_offsets(train_df: DataFrame, log_odds: str) -> DataFrame:
    """Fit the offsets with one penalised Newton step per perk, then one per (perk, tribe) pair."""
    predictions = with_formulas(train_df, {"expected": _sigmoid(log_odds)})
    agg_exprs = {
        "surplus": "sum(label - expected)",
        "evidence": "sum(expected * (1 - expected))",
        "rate": "avg(label)",
    }
    perk_window = "OVER (PARTITION BY perk_id)"
    perk_offset = {
        "perk_offset": f"sum(surplus) {perk_window} / (sum(evidence) {perk_window} + {SHRINKAGE})"
    }
    return with_formulas(
        predictions.groupBy("perk_id", "tribe").agg(*to_named_columns(agg_exprs)),
        perk_offset,
    ).selectExpr(
        "perk_id",
        "tribe",
        "rate",
        f"perk_offset + (surplus - perk_offset * evidence) / (evidence + {SHRINKAGE}) AS offset",
    )
