"""Engagement metrics: conversion, revenue, retention and net promoter score.

These metrics count each session once, even if it was logged repeatedly. Sessions are pre-aggregated
per user before the join with the labels, so crawler accounts don't skew it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from wayfolk.functions.dates import month_start
from wayfolk.functions.formulas import to_named_columns, divide_or_null, with_formulas
from wayfolk.functions.money import total_dollars
from wayfolk.operators.joins import lookup_join, hint_unique_keys
from wayfolk.operators.ordering import latest_per_key
from wayfolk.operators.trips import (
    IS_BOOKING,
    IS_CANCELLING,
    TRIP_PRICE,
    join_trip_prices,
    get_uncancelled_trips,
)
from wayfolk.sources.scratch import materialize

PRODUCTS = ("flight", "hotel")


def compute_monthly_metrics(
    sessions: DataFrame, flights: DataFrame, hotels: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute visitors, conversion and booked revenue per tribe and month, plus the previous month's revenue."""
    month_exprs = {"session_month": month_start("session_start")}
    valid_sessions = with_formulas(
        sessions.where("user_id IS NOT NULL AND session_start IS NOT NULL"), month_exprs
    )
    flag_exprs = {"booking": IS_BOOKING, "cancelling": IS_CANCELLING}
    deduped_sessions = valid_sessions.select(
        "session_id", "user_id", "session_month", *to_named_columns(flag_exprs)
    ).distinct()
    count_exprs = {
        "session_count": "count(*)",
        "bookings": "count_if(booking)",
        "cancellations": "count_if(cancelling)",
    }
    traffic = _aggregate_by_tribe(
        deduped_sessions, labels, ["session_month"], {"visitors": "1L"} | count_exprs
    )

    bookings = valid_sessions.where(IS_BOOKING).select(
        "session_id", "user_id", "trip_id", "session_month"
    )
    priced_bookings = join_trip_prices(bookings, flights, hotels).distinct()
    revenue = _aggregate_by_tribe(
        priced_bookings, labels, ["session_month"], {"booked": "sum(trip_cents)"}
    )

    metric_exprs = {
        "booking_rate": "bookings / session_count",
        "booked_usd": total_dollars("booked"),
    }
    per_tribe = with_formulas(
        traffic.join(revenue, ["cluster", "session_month"], "left"), metric_exprs
    ).drop("booked")
    previous_month_window = """
        PARTITION BY cluster ORDER BY 12 * year(session_month) + month(session_month)
        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
    """
    return with_formulas(
        per_tribe,
        {"previous_booked_usd": f"max(booked_usd) OVER ({previous_month_window})"},
    )


def compute_daily_metrics(
    sessions: DataFrame, labels: DataFrame, allowed_lateness_days: int
) -> DataFrame:
    """Count sessions, bookings and cancellations per tribe and day. Late arrivals count only in ``late_sessions``."""
    is_late = f"datediff(load_date, session_date) > {allowed_lateness_days}"
    count_exprs = {
        "session_count": f"count_if(NOT {is_late})",
        "bookings": f"count_if(booking AND NOT {is_late})",
        "cancellations": f"count_if(cancelling AND NOT {is_late})",
        "late_sessions": f"count_if({is_late})",
    }
    labelled_sessions = lookup_join(
        sessions, hint_unique_keys(labels), "user_id", spread_by="session_id"
    )
    return labelled_sessions.groupBy("cluster", "session_date").agg(
        *to_named_columns(count_exprs)
    )


def compute_discount_conversion(sessions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the booking rate per tribe, product and discount percentage offered."""
    product_exprs = {}
    for product in PRODUCTS:
        amount_column = f"{product}_discount_amount"
        product_exprs[f"{product}_percent"] = (
            f"if({product}_discount AND {amount_column} > 0, int({amount_column} * 100), 0)"
        )
        product_exprs[f"{product}_sold"] = (
            f"trip_id IS NOT NULL AND {product}_booked IS TRUE"
        )
    eligible_sessions = sessions.where(f"user_id IS NOT NULL AND NOT {IS_CANCELLING}")
    deduped_sessions = eligible_sessions.select(
        "session_id", "user_id", *to_named_columns(product_exprs)
    ).distinct()

    count_exprs = {"visits": "count(*)"} | {
        f"{product}_bookings": f"count_if({product}_sold)" for product in PRODUCTS
    }
    per_tribe = _aggregate_by_tribe(
        deduped_sessions,
        labels,
        [f"{product}_percent" for product in PRODUCTS],
        count_exprs,
    )
    stack_args = ", ".join(
        f"'{product}', {product}_percent, {product}_bookings" for product in PRODUCTS
    )
    unpivoted = per_tribe.selectExpr(
        "*",
        f"stack({len(PRODUCTS)}, {stack_args}) AS (product, discount_percent, sold)",
    )
    metric_exprs = {
        "session_count": "sum(visits)",
        "bookings": "sum(sold)",
        "booking_rate": "sum(sold) / sum(visits)",
    }
    return unpivoted.groupBy("cluster", "product", "discount_percent").agg(
        *to_named_columns(metric_exprs)
    )


def compute_cohort_retention(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute the share of each monthly sign-up cohort that is active in each month since sign-up."""
    cohorts = users.where("sign_up_date IS NOT NULL").selectExpr(
        "user_id", f"{month_start('sign_up_date')} AS cohort_month"
    )
    active_months = sessions.selectExpr(
        "user_id", f"{month_start('session_start')} AS visit_month"
    ).distinct()
    retained_counts = (
        active_months.join(cohorts, "user_id")
        .where("visit_month >= cohort_month")
        .groupBy(
            "cohort_month",
            expr("int(months_between(visit_month, cohort_month)) AS months_since"),
        )
        .agg(expr("count(*) AS returning_users"))
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(expr("count(*) AS cohort_users"))
    return retained_counts.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "months_since",
        "cohort_users",
        "returning_users",
        "returning_users / cohort_users AS retention",
    )


def promoter_score(surveys: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the net promoter score per tribe from each user's latest valid response per trip."""
    valid_responses = surveys.where(
        "score BETWEEN 0 AND 10 AND trip_id IS NOT NULL AND user_id IS NOT NULL"
    ).drop("remark")
    latest_responses = latest_per_key(
        valid_responses, ["user_id", "trip_id"], "struct(answered_at, survey_id)"
    )
    count_exprs = {
        "answers": "count(*)",
        "promoters": "count_if(score >= 9)",
        "detractors": "count_if(score <= 6)",
    }
    score_exprs = {"promoter_score": "100 * (promoters - detractors) / answers"}
    return with_formulas(
        _aggregate_by_tribe(latest_responses, labels, [], count_exprs), score_exprs
    )


def compute_peak_seasons(
    sessions: DataFrame,
    flights: DataFrame,
    hotels: DataFrame,
    labels: DataFrame,
    peak_months: int,
) -> DataFrame:
    """Compute uncancelled trips and revenue per tribe and travel month, flagging each tribe's peak months.

    A trip starts at the earlier of its departure and check-in. ``season_index`` is the month's trip count
    divided by the tribe's average over the months in which it has trips.
    """
    departures = hint_unique_keys(
        flights.select("trip_id", "departure_time", "base_fare_usd")
    )
    stays = hint_unique_keys(
        hotels.select("trip_id", "check_in_time", "hotel_per_room_usd", "rooms")
    )
    trips = (
        get_uncancelled_trips(sessions)
        .join(departures, "trip_id", "left")
        .join(stays, "trip_id", "left")
    )
    trips_with_month = with_formulas(
        trips, {"travel_month": month_start("least(departure_time, check_in_time)")}
    )
    agg_exprs = {"trips": "count(*)", "cents": f"sum({TRIP_PRICE})"}
    metric_exprs = {
        "booked_usd": total_dollars("cents"),
        "season_index": "trips / avg(trips) OVER (PARTITION BY cluster)",
        "is_peak": f"row_number() OVER (PARTITION BY cluster ORDER BY trips DESC, travel_month) <= {peak_months}",
    }
    monthly_totals = _aggregate_by_tribe(
        trips_with_month.where("travel_month IS NOT NULL"),
        labels,
        ["travel_month"],
        agg_exprs,
    )
    return with_formulas(monthly_totals, metric_exprs).drop("cents")


def compute_grant_impact(
    sessions: DataFrame, grants: DataFrame, perks: DataFrame, window_days: int
) -> DataFrame:
    """Per perk, compare holders' sessions and bookings in the ``window_days`` before and after their first grant.

    The grant day counts as after. Rather than being joined, grants and sessions are unioned into one timeline per
    user, with at most one row per day plus one per perk, and range windows sum the days around each grant.

    Holders whose periods extend beyond the log's date range are reported separately, with ``periods_complete``
    false, since their before and after counts are not comparable.
    """
    valid_sessions = sessions.where("user_id IS NOT NULL AND session_start IS NOT NULL")
    session_exprs = {"day": "unix_date(date(session_start))", "booking": IS_BOOKING}
    count_exprs = {"sessions": "count(*)", "bookings": "count_if(booking)"}
    deduped_sessions = valid_sessions.select(
        "session_id", "user_id", *to_named_columns(session_exprs)
    ).distinct()
    daily_counts = materialize(
        deduped_sessions.groupBy("user_id", "day").agg(*to_named_columns(count_exprs))
    )
    first_day, last_day = map(lit, daily_counts.agg(F.min("day"), F.max("day")).first())

    valid_grants = grants.where("user_id IS NOT NULL AND granted_at IS NOT NULL")
    matched_grants = lookup_join(
        valid_grants,
        perks.selectExpr("id AS perk_id"),
        "perk_id",
        "left_semi",
        spread_by="user_id",
    )
    first_grants = matched_grants.groupBy("user_id", "perk_id").agg(
        expr("unix_date(date(min(granted_at))) AS day")
    )

    periods = {
        "before": f"{window_days} PRECEDING AND 1 PRECEDING",
        "after": f"CURRENT ROW AND {window_days - 1} FOLLOWING",
    }
    window_exprs = {
        f"{metric}_{period}": f"sum({metric}) OVER (PARTITION BY user_id ORDER BY day RANGE BETWEEN {bounds})"
        for period, bounds in periods.items()
        for metric in count_exprs
    }
    timeline = with_formulas(
        daily_counts.unionByName(first_grants, allowMissingColumns=True), window_exprs
    )
    agg_exprs = {"holders": "count(*)"} | {
        name: f"coalesce(sum({name}), 0)" for name in window_exprs
    }
    rate_exprs = {
        f"booking_rate_{period}": divide_or_null(
            f"bookings_{period}", f"sessions_{period}"
        )
        for period in periods
    }
    is_complete = coalesce(
        col("day").between(first_day + window_days, last_day - window_days + 1),
        lit(False),
    )
    holders_by_perk = timeline.where("perk_id IS NOT NULL").groupBy(
        "perk_id", is_complete.alias("periods_complete")
    )
    return with_formulas(holders_by_perk.agg(*to_named_columns(agg_exprs)), rate_exprs)


def _aggregate_by_tribe(
    df: DataFrame,
    labels: DataFrame,
    group_columns: Sequence[str],
    agg_exprs: Mapping[str, str],
) -> DataFrame:
    """Pre-aggregate by user and ``group_columns``, then roll the results up to tribe level."""
    per_user = df.groupBy("user_id", *group_columns).agg(*to_named_columns(agg_exprs))
    sum_exprs = {name: f"sum({name})" for name in agg_exprs}
    return (
        per_user.join(hint_unique_keys(labels), "user_id")
        .groupBy("cluster", *group_columns)
        .agg(*to_named_columns(sum_exprs))
    )
