"""Per-user metric definitions and aggregation.

Every metric is an expression over *totals*: counts, sums and maxima of the user's session rows. These are
partially aggregated in each task, so a crawler account costs no more to shuffle than any other. Totals from
separate batches can also be merged, so stored profiles are updated incrementally without rereading history.

All of a user's rows are included, even older and duplicate ones. A cancellation session repeats its trip, so
that trip and its price are counted twice; ``trips.compute_net_spend`` shows the difference.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from enum import Flag, auto

from pyspark.sql import DataFrame

from wayfolk.functions.dates import day
from wayfolk.functions.formulas import (
    to_named_columns,
    divide_or_null,
    divide_or_zero,
    with_formulas,
)
from wayfolk.functions.money import to_hundredths, total_dollars
from wayfolk.operators import trips
from wayfolk.operators.activity import is_eligible, is_recent
from wayfolk.operators.distances import with_flight_distance, with_home_airport
from wayfolk.operators.hot_keys import Probe
from wayfolk.operators.trips import FARE, HOTEL_COST
from wayfolk.settings import Settings
from wayfolk.sizing import fits_broadcast
from wayfolk.sources import BookingLogs


class MetricDependencies(Flag):
    """Inputs that a set of metrics requires in addition to the session rows."""

    NOTHING = 0
    FLIGHTS = auto()
    HOTELS = auto()
    DISTANCES = auto()


@dataclass(frozen=True)
class Metrics:
    """A set of metrics. Combine sets with ``|``.

    Attributes:
        totals: aggregates over all of a user's session rows.
        trip_totals: aggregates over rows with a trip. May be null for users with no trips.
        derived: SQL expressions over ``totals`` and ``trip_totals``.
    """

    totals: Mapping[str, str] = field(default_factory=dict)
    trip_totals: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    needs: MetricDependencies = MetricDependencies.NOTHING

    def __or__(self, other: "Metrics") -> "Metrics":
        return Metrics(
            {**self.totals, **other.totals},
            {**self.trip_totals, **other.trip_totals},
            {**self.derived, **other.derived},
            self.needs | other.needs,
        )


RECENCY_METRICS = Metrics(totals={"latest_session": "date(max(session_end))"})

VOLUME_METRICS = Metrics(
    totals={
        "total_sessions": "count(*)",
        "total_trips": "count(trip_id)",
        "total_clicks": "sum(page_clicks)",
        "rows_with_clicks": "count(page_clicks)",
    },
    derived={"average_clicks": divide_or_null("total_clicks", "rows_with_clicks")},
)

# A null flag is neither true nor false, so its row is excluded from all three counts.
BOOKING_METRICS = Metrics(
    totals={
        "total_only_flights": "count_if(trip_id IS NOT NULL AND flight_booked AND NOT hotel_booked)",
        "total_only_hotels": "count_if(trip_id IS NOT NULL AND hotel_booked AND NOT flight_booked)",
        "total_together": "count_if(trip_id IS NOT NULL AND flight_booked AND hotel_booked)",
    }
)

CANCELLATION_METRICS = Metrics(
    trip_totals={"cancelled_trips": "count(DISTINCT if(cancellation, trip_id, NULL))"},
    derived={"total_cancellations": "coalesce(cancelled_trips, 0L)"},
)

_HAS_FLIGHT_DISCOUNT = "flight_discount AND flight_discount_amount > 0"
_HAS_HOTEL_DISCOUNT = "hotel_discount AND hotel_discount_amount > 0"

DISCOUNT_METRICS = Metrics(
    totals={
        "total_sessions": "count(*)",
        "flight_discount_sum": "sum(flight_discount_amount)",
        "flight_discount_rows": "count(flight_discount_amount)",
        "hotel_discount_sum": "sum(hotel_discount_amount)",
        "hotel_discount_rows": "count(hotel_discount_amount)",
        "flight_only_offers": f"count_if({_HAS_FLIGHT_DISCOUNT} AND NOT hotel_discount)",
        "hotel_only_offers": f"count_if({_HAS_HOTEL_DISCOUNT} AND NOT flight_discount)",
        "double_offers": f"count_if({_HAS_FLIGHT_DISCOUNT} AND {_HAS_HOTEL_DISCOUNT})",
    },
    derived={
        "average_flight_discount": divide_or_zero(
            "flight_discount_sum", "flight_discount_rows"
        ),
        "average_hotel_discount": divide_or_zero(
            "hotel_discount_sum", "hotel_discount_rows"
        ),
        "flight_discount_proportion": divide_or_zero(
            "flight_only_offers", "total_sessions"
        ),
        "hotel_discount_proportion": divide_or_zero(
            "hotel_only_offers", "total_sessions"
        ),
        "both_discount_proportion": divide_or_zero("double_offers", "total_sessions"),
    },
)

_BOOKINGS_TIMES_OFFERS = """
    double(flight_only_offers) * total_only_flights
    + double(hotel_only_offers) * total_only_hotels
    + double(double_offers) * total_together
"""

RATIO_METRICS = Metrics(
    derived={
        "total_cancellation_rate": divide_or_zero("total_cancellations", "total_trips"),
        "engagement_index": divide_or_zero(
            f"{VOLUME_METRICS.derived['average_clicks']} * total_trips", "total_clicks"
        ),
        "conversion_rate": divide_or_zero("total_trips", "total_sessions"),
        "prefers_flights": divide_or_zero("total_only_flights", "total_trips"),
        "prefers_hotels": divide_or_zero("total_only_hotels", "total_trips"),
        "prefers_both": divide_or_zero("total_together", "total_trips"),
        "discount_responsiveness": divide_or_zero(
            _BOOKINGS_TIMES_OFFERS, "double(total_sessions) * total_trips"
        ),
        "click_efficiency": divide_or_zero("total_clicks", "total_trips"),
    }
)
BEHAVIOUR_METRICS = (
    VOLUME_METRICS
    | BOOKING_METRICS
    | CANCELLATION_METRICS
    | DISCOUNT_METRICS
    | RATIO_METRICS
)

LUGGAGE_METRICS = Metrics(
    trip_totals={"bag_sum": "sum(checked_bags)", "bag_rows": "count(checked_bags)"},
    derived={"average_checked_bags": divide_or_zero("bag_sum", "bag_rows")},
    needs=MetricDependencies.FLIGHTS,
)

SPENDING_METRICS = Metrics(
    trip_totals={"hotel_cents": f"sum({HOTEL_COST})", "flight_cents": f"sum({FARE})"},
    derived={
        "total_hotel_usd_spent": total_dollars("hotel_cents"),
        "total_flight_usd_spent": total_dollars("flight_cents"),
        "total_usd_spent": total_dollars(
            "coalesce(hotel_cents + flight_cents, hotel_cents, flight_cents)"
        ),
    },
    needs=MetricDependencies.FLIGHTS | MetricDependencies.HOTELS,
)

PACKAGE_SPENDING_METRICS = Metrics(
    trip_totals={"package_cents": f"sum({HOTEL_COST} + {FARE})"},
    derived={"total_usd_spent_both": total_dollars("package_cents")},
    needs=MetricDependencies.FLIGHTS | MetricDependencies.HOTELS,
)

# Savings are summed as percent times cents (10,000 units per dollar). ADS stands for average dollars saved.
HOTEL_SAVINGS_METRICS = Metrics(
    trip_totals={
        "hotel_saving_sum": f"sum({to_hundredths('hotel_discount_amount')} * {HOTEL_COST})",
        "hotel_saving_rows": "count(hotel_discount_amount, hotel_per_room_usd, rooms)",
    },
    derived={
        "ads_hotel": divide_or_null("hotel_saving_sum", "1e4 * hotel_saving_rows")
    },
    needs=MetricDependencies.HOTELS,
)

# Distances are summed in fixed-point units of about a micrometre so that, as with cents, sums are order-independent.
_DISTANCE_UNITS_PER_KM = 2**30

FLIGHT_SAVINGS_METRICS = Metrics(
    trip_totals={
        "flight_saving_sum": f"sum({to_hundredths('flight_discount_amount')} * {FARE})",
        "km_sum": f"sum(rint(distance_km * {_DISTANCE_UNITS_PER_KM})) / {_DISTANCE_UNITS_PER_KM}",
    },
    derived={
        "total_discount_usd": divide_or_zero("flight_saving_sum", "1e4"),
        "total_km": "coalesce(km_sum, 0D)",
        "ads_per_km": divide_or_zero("flight_saving_sum", "1e4 * km_sum"),
    },
    needs=MetricDependencies.FLIGHTS | MetricDependencies.DISTANCES,
)

PROFILE_METRICS = (
    RECENCY_METRICS
    | BEHAVIOUR_METRICS
    | LUGGAGE_METRICS
    | SPENDING_METRICS
    | HOTEL_SAVINGS_METRICS
)

# The session columns that trip totals may use.
_TRIP_COLUMNS = (
    "session_id",
    "user_id",
    "trip_id",
    "flight_discount_amount",
    "hotel_discount_amount",
    "cancellation",
)


def compute_user_metrics(
    logs: BookingLogs, metrics: Metrics, settings: Settings
) -> DataFrame:
    """Return one row per active user, with their account columns and ``metrics``."""
    return derive_metrics(
        user_totals(logs, metrics, settings), logs.users, metrics, settings
    )


def compute_metrics_from_joined(
    joined_df: DataFrame, users_df: DataFrame, metrics: Metrics
) -> DataFrame:
    """Like ``compute_user_metrics``, but for active users' sessions already joined with user and trip data."""
    sessions_df = (
        with_flight_distance(joined_df)
        if MetricDependencies.DISTANCES in metrics.needs
        else joined_df
    )
    totals_df = _aggregate_per_user(
        sessions_df, {**metrics.totals, **metrics.trip_totals}
    )
    return with_formulas(totals_df.join(users_df, "user_id"), metrics.derived)


def user_totals(
    logs: BookingLogs,
    metrics: Metrics,
    settings: Settings,
    known_on: Sequence[date] = (),
) -> DataFrame:
    """Aggregate the totals and the ``recent_sessions`` count for every user id in the sessions.

    If joining the detail tables needs no shuffle, everything is computed in one scan. Otherwise only rows
    with a trip, pruned to the required columns, go through the joins. The session and trip totals are then
    already co-partitioned by user for the final join.

    With ``known_on`` dates, the same scans yield a row per user and ``snapshot_date``, over sessions loaded before it.
    """
    sessions_df = logs.sessions.where("user_id IS NOT NULL")
    session_aggs = {
        "recent_sessions": f"count_if({is_recent(settings)})",
        **metrics.totals,
    }
    detail_dfs = _get_trip_detail_tables(logs, metrics.needs)
    if MetricDependencies.DISTANCES not in metrics.needs and all(
        fits_broadcast(df) for df in detail_dfs
    ):
        return _aggregate_per_user(
            trips.with_trip_details(sessions_df, *detail_dfs),
            {**session_aggs, **metrics.trip_totals},
            known_on,
        )

    trip_sessions_df = sessions_df.where(trips.HAS_TRIP).selectExpr(
        *_TRIP_COLUMNS, *(["load_date"] if known_on else [])
    )
    probe = Probe(
        trip_sessions_df.select("session_id", "user_id", "trip_id"),
        shared=MetricDependencies.DISTANCES in metrics.needs,
    )
    joined_df = trips.join_trip_sessions(trip_sessions_df, *detail_dfs, keys_from=probe)
    if MetricDependencies.DISTANCES in metrics.needs:
        # Join home airports last so the aggregation can reuse that join's partitioning.
        joined_df = with_flight_distance(
            with_home_airport(joined_df, logs.users, probe)
        )
    join_keys = ["user_id", "snapshot_date"] if known_on else ["user_id"]
    return _aggregate_per_user(sessions_df, session_aggs, known_on).join(
        _aggregate_per_user(joined_df, metrics.trip_totals, known_on), join_keys, "left"
    )


def derive_metrics(
    totals_df: DataFrame, users_df: DataFrame, metrics: Metrics, settings: Settings
) -> DataFrame:
    """Filter ``totals_df`` to active users and add their account columns and derived metrics."""
    return with_formulas(
        totals_df.where(is_eligible(settings)).join(users_df, "user_id"),
        metrics.derived,
    )


def _get_trip_detail_tables(
    logs: BookingLogs, dependencies: MetricDependencies
) -> list[DataFrame]:
    detail_dfs = []
    if MetricDependencies.FLIGHTS in dependencies:
        detail_dfs.append(trips.select_flight_facts(logs.flights))
    if MetricDependencies.HOTELS in dependencies:
        detail_dfs.append(trips.select_hotel_facts(logs.hotels))
    return detail_dfs


def _aggregate_per_user(
    df: DataFrame, agg_exprs: Mapping[str, str], known_on: Sequence[date] = ()
) -> DataFrame:
    if not known_on:
        return df.groupBy("user_id").agg(*to_named_columns(agg_exprs))
    snapshots_df = df.selectExpr(
        "*", f"explode(array({', '.join(map(day, known_on))})) AS snapshot_date"
    )
    return (
        snapshots_df.where("load_date < snapshot_date")
        .groupBy("user_id", "snapshot_date")
        .agg(*to_named_columns(agg_exprs))
    )
