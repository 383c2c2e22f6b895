"""Build user profiles: one row per active user, with metrics and derived bargain-hunter indices."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wayfolk.functions.formulas import to_named_columns, with_formulas
from wayfolk.operators import metrics
from wayfolk.operators.distances import with_flight_distance
from wayfolk.operators.scaling import Scaler, ScalerPerDay
from wayfolk.settings import Settings
from wayfolk.sources import BookingLogs
from wayfolk.sources.schemas import Schema
from wayfolk.sources.scratch import checkpoint, materialize

PROFILE_SCHEMA = {
    "user_id": "bigint",
    "birthdate": "date",
    "gender": "string",
    "married": "boolean",
    "has_children": "boolean",
    "home_country": "string",
    "home_city": "string",
    "latest_session": "date",
    "total_trips": "bigint",
    "total_cancellations": "bigint",
    "total_sessions": "bigint",
    "total_cancellation_rate": "double",
    "average_checked_bags": "double",
    "prefers_flights": "double",
    "prefers_hotels": "double",
    "prefers_both": "double",
    "conversion_rate": "double",
    "average_clicks": "double",
    "total_clicks": "bigint",
    "click_efficiency": "double",
    "average_hotel_discount": "double",
    "average_flight_discount": "double",
    "flight_discount_proportion": "double",
    "hotel_discount_proportion": "double",
    "both_discount_proportion": "double",
    "discount_responsiveness": "double",
    "total_hotel_usd_spent": "double",
    "total_flight_usd_spent": "double",
    "total_usd_spent": "double",
    "hotel_hunter_index": "double",
}
ENRICHED_SCHEMA = PROFILE_SCHEMA | {
    "scaled_ads_per_km": "double",
    "flight_hunter_index": "double",
}


@dataclass(frozen=True)
class HunterIndex:
    """Columns of a product's bargain-hunter index: savings scaled across users * discount share * average discount."""

    name: str
    savings: str
    scaled_savings: str
    share: str
    depth: str


HOTEL_HUNTER = HunterIndex(
    "hotel_hunter_index",
    "ads_hotel",
    "scaled_hotel_ads",
    "hotel_discount_proportion",
    "average_hotel_discount",
)
FLIGHT_HUNTER = HunterIndex(
    "flight_hunter_index",
    "ads_per_km",
    "scaled_ads_per_km",
    "flight_discount_proportion",
    "average_flight_discount",
)


def fit_savings_scaler(metrics_df: DataFrame, *indices: HunterIndex) -> Scaler:
    """Fit a scaler on the savings columns of the given indices."""
    return Scaler.fit(metrics_df, [index.savings for index in indices])


def with_hunter_indices(
    metrics_df: DataFrame, scaler: Scaler | ScalerPerDay, *indices: HunterIndex
) -> DataFrame:
    """Add each index and its scaled savings, defaulting to 0 for users without savings."""
    formulas = {}
    for index in indices:
        scaled_expr = f"coalesce({scaler.min_max(index.savings)}, 0D)"
        formulas[index.scaled_savings] = scaled_expr
        formulas[index.name] = (
            f"coalesce({scaled_expr} * {index.share} * {index.depth}, 0D)"
        )
    return with_formulas(metrics_df, formulas)


def fit_transform_hunter_indices(
    metrics_df: DataFrame, *indices: HunterIndex
) -> DataFrame:
    """Fit the savings scaler and add the indices, checkpointing the input to avoid computing it twice."""
    metrics_df = checkpoint(metrics_df)
    return with_hunter_indices(
        metrics_df, fit_savings_scaler(metrics_df, *indices), *indices
    )


def select_profile_columns(df: DataFrame, schema: Schema = PROFILE_SCHEMA) -> DataFrame:
    """Select the profile columns in schema order, replacing null strings with empty strings."""
    return df.selectExpr(
        *(
            f"coalesce({name}, '') AS {name}" if data_type == "string" else name
            for name, data_type in schema.items()
        )
    )


def user_profile(logs: BookingLogs, settings: Settings) -> DataFrame:
    """Build a profile for each active user."""
    metrics_df = metrics.compute_user_metrics(logs, metrics.PROFILE_METRICS, settings)
    required_columns = [
        HOTEL_HUNTER.savings,
        *(name for name in PROFILE_SCHEMA if name != HOTEL_HUNTER.name),
    ]
    return select_profile_columns(
        fit_transform_hunter_indices(
            metrics_df.selectExpr(*required_columns), HOTEL_HUNTER
        )
    )


def enriched_profile(metrics_df: DataFrame) -> DataFrame:
    """Build profiles with both hunter indices from user metrics that include flight savings."""
    base_columns = (name for name in PROFILE_SCHEMA if name != HOTEL_HUNTER.name)
    selected_df = metrics_df.select(
        HOTEL_HUNTER.savings, FLIGHT_HUNTER.savings, *base_columns
    )
    return select_profile_columns(
        fit_transform_hunter_indices(selected_df, HOTEL_HUNTER, FLIGHT_HUNTER),
        ENRICHED_SCHEMA,
    )


def enrich_profile(profile: DataFrame, extract: DataFrame) -> DataFrame:
    """Add the flight hunter index, computed from discounts and distances in the session extract.

    Savings are scaled across all users in the extract. Profile users missing from the extract default to 0.
    """
    sessions = extract.where("user_id IS NOT NULL").withColumnRenamed(
        "fd_amount", "flight_discount_amount"
    )
    totals = (
        with_flight_distance(sessions)
        .groupBy("user_id")
        .agg(*to_named_columns(metrics.FLIGHT_SAVINGS_METRICS.trip_totals))
    )
    metrics_df = with_formulas(totals, metrics.FLIGHT_SAVINGS_METRICS.derived)
    savings = materialize(metrics_df.select("user_id", FLIGHT_HUNTER.savings))
    joined_df = profile.join(savings, "user_id", "left")
    return with_hunter_indices(
        joined_df, fit_savings_scaler(savings, FLIGHT_HUNTER), FLIGHT_HUNTER
    ).selectExpr(*ENRICHED_SCHEMA)


def rank_top_hunters(df: DataFrame, top_n: int) -> DataFrame:
    """Rank the ``top_n`` users with a positive index for each product. Each task emits only its local top N."""
    rankings = []
    for product, index in (("flight", FLIGHT_HUNTER), ("hotel", HOTEL_HUNTER)):
        # Round so that floating-point error does not break ties.
        scored_df = df.selectExpr(
            f"-round({index.name}, 9) AS score",
            "user_id",
            f"{index.name} AS hunter_index",
        )
        top_df = (
            scored_df.where("hunter_index > 0").orderBy("score", "user_id").limit(top_n)
        )
        ranked_df = top_df.selectExpr(
            "posexplode(sort_array(collect_list(struct(*)))) AS (place, hunter)"
        )
        rankings.append(
            ranked_df.selectExpr(
                f"'{product}' AS product",
                "place + 1 AS hunter_rank",
                "hunter.user_id",
                "hunter.hunter_index",
            )
        )
    return rankings[0].unionByName(rankings[1])
