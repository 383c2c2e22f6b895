"""Perk eligibility, stock allocation and programme cost."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from wayfolk.functions.dates import day
from wayfolk.functions.formulas import to_named_columns, divide_or_null
from wayfolk.functions.money import to_hundredths, total_dollars
from wayfolk.operators.joins import lookup_join
from wayfolk.operators.ordering import with_group_row_number
from wayfolk.operators.perk_sheet import validate_perks, filter_valid_perks
from wayfolk.sizing import get_window_group_limit_threshold

# The only requirement that can be checked automatically; any other text needs manual review.
MINIMUM_SPEND_PATTERN = r"\AMinimum spend of \$([0-9]{1,9})\z"

_IS_INACTIVE = "status IS DISTINCT FROM 'Active'"
_MINIMUM_USD = (
    f"int(nullif(regexp_extract(min_requirements, r'{MINIMUM_SPEND_PATTERN}'), ''))"
)


def filter_available_perks(perks_df: DataFrame, as_of: date) -> DataFrame:
    """Return the perks that are valid, active, within their validity period and not out of stock."""
    valid_df = filter_valid_perks(validate_perks(perks_df))
    return valid_df.where(
        f"NOT ({_IS_INACTIVE} OR {_is_outside_validity_period(as_of)}) AND (quantity_available <= 0) IS NOT TRUE"
    )


def join_tribe_perks(
    members_df: DataFrame, perks_df: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Join each member to their segment's perks, prefixing the perk's ``id`` and ``name`` with ``perk_``."""
    renamed_df = perks_df.withColumnsRenamed({"id": "perk_id", "name": "perk_name"})
    return lookup_join(
        members_df, renamed_df, "cluster", spread_by="user_id", keys_from=keys_from
    )


def evaluate_eligibility(
    members_df: DataFrame, perks_df: DataFrame, as_of: date
) -> DataFrame:
    """Return an eligibility ``verdict`` for each member and perk in their segment, using ``total_usd_spent``."""
    perk_terms_df = perks_df.selectExpr(
        "id",
        "cluster",
        "quantity_available",
        f"{_MINIMUM_USD} AS minimum_usd",
        f"""CASE WHEN {_IS_INACTIVE} THEN 'inactive'
                 WHEN {_is_outside_validity_period(as_of)} THEN 'out_of_dates'
                 WHEN minimum_usd IS NULL AND min_requirements IS NOT NULL THEN 'needs_review' END AS obstacle""",
    )
    verdict_expr = "coalesce(obstacle, if(total_usd_spent < minimum_usd, 'below_minimum', 'eligible')) AS verdict"
    return join_tribe_perks(members_df, perk_terms_df).selectExpr(
        "user_id",
        "perk_id",
        "total_usd_spent",
        "minimum_usd",
        verdict_expr,
        "quantity_available",
    )


def allocate_stock(eligibility_df: DataFrame) -> DataFrame:
    """Rank each perk's eligible users by descending spend and allocate the available stock in that order.

    A whole segment can be eligible for one perk. For low-stock perks, each task keeps only its top rows before the
    shuffle; other perks use distributed row numbering. ``eligibility_df`` is read once for each path.
    """
    eligible_df = eligibility_df.where(
        "verdict = 'eligible' AND (quantity_available <= 0) IS NOT TRUE"
    )
    eligible_df = eligible_df.drop("verdict", "minimum_usd")
    order_by = [desc("total_usd_spent"), "user_id"]
    group_limit = get_window_group_limit_threshold(eligibility_df.sparkSession)
    row_number = F.row_number().over(Window.partitionBy("perk_id").orderBy(*order_by))
    low_stock_df = (
        eligible_df.where(f"quantity_available <= {group_limit}")
        .withColumn("queue_no", row_number)
        .where(f"queue_no <= {group_limit}")
    )
    high_stock_df = eligible_df.where(
        f"(quantity_available <= {group_limit}) IS NOT TRUE"
    )
    ranked_df = with_group_row_number(
        high_stock_df, "perk_id", order_by, "queue_no"
    ).union(low_stock_df)
    allocated_df = ranked_df.where(
        "quantity_available IS NULL OR queue_no <= quantity_available"
    )
    return allocated_df.select("perk_id", "user_id", "queue_no", "total_usd_spent")


def compute_programme_cost(members_df: DataFrame, perks_df: DataFrame) -> DataFrame:
    """Compute each segment's cost of giving every member all its perks, and compare it with member spend.

    Both sides are aggregated per segment and then multiplied, which avoids a many-to-many join.
    """
    member_aggs = {
        "members": "count(*)",
        "spent": f"sum({to_hundredths('total_usd_spent')})",
    }
    perk_aggs = {
        "perks": "count(*)",
        "unpriced": "count_if(cost_to_agency IS NULL)",
        "price": f"sum({to_hundredths('cost_to_agency')})",
    }
    cost_exprs = {
        "offers": "members * coalesce(perks, 0)",
        "unpriced_offers": "members * coalesce(unpriced, 0)",
        "cost_usd": total_dollars("members * price"),
        "member_spend_usd": total_dollars("spent"),
        "cost_share": divide_or_null("cost_usd", "member_spend_usd"),
    }
    segment_totals_df = members_df.groupBy("cluster").agg(
        *to_named_columns(member_aggs)
    )
    joined_df = segment_totals_df.join(
        perks_df.groupBy("cluster").agg(*to_named_columns(perk_aggs)), "cluster", "left"
    )
    return joined_df.select("cluster", "members", *to_named_columns(cost_exprs))


def _is_outside_validity_period(as_of: date) -> str:
    return (
        f"(availability_dates > {day(as_of)} OR expiration_date < {day(as_of)}) IS TRUE"
    )
