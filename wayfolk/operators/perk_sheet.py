"""Build the perk catalogue and validate perks and historical grants against database constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wayfolk.functions.formulas import matching_labels, to_named_columns, with_formulas
from wayfolk.operators.joins import lookup_join
from wayfolk.sources.literals import create_literal_df

APPLIES_TO = ("flights", "hotels", "rentals", "extra_promotional")

# Length limits and allowed values enforced by the perk database.
MAX_NAME_LENGTH = 255
MAX_CODE_LENGTH = 50
CATEGORIES = (
    "Luxury",
    "Budget",
    "Family",
    "Standard",
    "Refund",
    "Special",
    "Seasonal",
    "Miscellaneous",
)
STATUSES = ("Active", "Inactive")

# Standard programme: one main perk and three extras per tribe, as (name, cluster, category, applies_to).
STANDARD_PERKS = (
    ("Exclusive Discounts", 0, "Luxury", ("flights", "hotels", "extra_promotional")),
    ("1 Night Free Hotel With Flight", 2, "Standard", ("flights", "hotels")),
    ("No Cancellation Fees", 3, "Refund", ("flights", "hotels")),
    ("Free Hotel Meal", 4, "Standard", ("hotels",)),
    ("Free Checked Bag", 1, "Standard", ("flights",)),
    ("Birthday Bonus Miles", 1, "Special", ("flights", "extra_promotional")),
    ("Special Occasion Upgrade", 1, "Luxury", ("hotels", "extra_promotional")),
    ("Holiday Travel Voucher", 1, "Seasonal", ("flights", "hotels")),
    ("Birthday Bar Tab", 4, "Special", ("hotels",)),
    ("Seasonal Festival Pass", 4, "Seasonal", ("extra_promotional",)),
    ("Seasonal Flash Sales Alerts", 4, "Seasonal", ("extra_promotional",)),
    ("Birthday Breakfast in Bed", 2, "Special", ("hotels",)),
    ("Seasonal Sightseeing Tours", 2, "Seasonal", ("extra_promotional",)),
    ("Holiday Wellness Package", 2, "Family", ("hotels",)),
    ("Birthday Flash Sale", 3, "Special", ("extra_promotional",)),
    ("Flexible Holiday Package", 3, "Refund", ("flights", "hotels")),
    ("Special Occasion Refund", 3, "Refund", ("flights", "hotels")),
    ("Birthday Coupon Book", 0, "Miscellaneous", ("extra_promotional",)),
    ("Holiday Cashback", 0, "Budget", ("flights", "hotels")),
    ("Special Occasion Gift Cards", 0, "Luxury", ("extra_promotional",)),
)

_PERK_RULES = {
    "name_missing": "name IS NULL",
    "name_too_long": f"length(name) > {MAX_NAME_LENGTH}",
    "code_too_long": f"length(perk_code) > {MAX_CODE_LENGTH}",
    "code_repeated": "code_uses > 1",
    "bad_category": f"category NOT IN {CATEGORIES}",
    "bad_status": f"status NOT IN {STATUSES}",
}
_GRANT_RULES = {
    "key_missing": "user_id IS NULL OR perk_id IS NULL",
    "unknown_user": "user_id IS NOT NULL AND user_known IS NULL",
    "unknown_perk": "perk_id IS NOT NULL AND perk_valid IS NULL",
}


def build_standard_sheet(spark: SparkSession) -> DataFrame:
    """Build the perk sheet for the standard programme, with IDs starting at 1 and null perk codes."""
    rows = [
        (
            perk_id,
            cluster,
            name,
            None,
            category,
            *(flag in applies_to for flag in APPLIES_TO),
        )
        for perk_id, (name, cluster, category, applies_to) in enumerate(
            STANDARD_PERKS, start=1
        )
    ]
    flag_fields = ", ".join(f"{flag} boolean" for flag in APPLIES_TO)
    schema = f"id bigint, cluster int, name string, perk_code string, category string, {flag_fields}"
    return create_literal_df(spark, rows, schema)


def build_catalogue(perks: DataFrame) -> DataFrame:
    """Build the catalogue, generating missing perk codes (PK101 for ID 1) and formatting flags as Yes/No."""
    return perks.selectExpr(
        "id",
        "cluster",
        "name",
        "coalesce(perk_code, concat('PK', CAST(id AS decimal(20)) + 100)) AS perk_code",
        "category",
        *(f"if({flag}, 'Yes', 'No') AS {flag}" for flag in APPLIES_TO),
    )


def validate_perks(perks: DataFrame) -> DataFrame:
    """Add a ``broken_rules`` array of failed validation rules, which is empty for valid perks."""
    code_counts = perks.groupBy("perk_code").agg(expr("count(*) AS code_uses"))
    joined_df = lookup_join(perks, code_counts, "perk_code", "left", spread_by="id")
    return joined_df.selectExpr(
        *perks.columns, f"{matching_labels(_PERK_RULES)} AS broken_rules"
    )


def filter_valid_perks(validated_perks: DataFrame) -> DataFrame:
    """Return the perks that passed all validation rules."""
    return validated_perks.where("size(broken_rules) = 0").drop("broken_rules")


def deduplicate_grants(grants: DataFrame) -> DataFrame:
    """Return the earliest grant time and row count per user and perk. Null keys are grouped together."""
    return grants.groupBy("user_id", "perk_id").agg(
        *to_named_columns({"granted_at": "min(granted_at)", "grant_rows": "count(*)"})
    )


def validate_grants(
    grants: DataFrame, users: DataFrame, validated_perks: DataFrame
) -> DataFrame:
    """Add a ``reason`` column with each grant's first failed validation rule, or null if it is valid."""
    reasons_expr = matching_labels(_GRANT_RULES | {"rejected_perk": "NOT perk_valid"})
    return _lookup_foreign_keys(grants, users, validated_perks, grants).selectExpr(
        *grants.columns, f"get({reasons_expr}, 0) AS reason"
    )


def find_violations(perks: DataFrame, grants: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per rule violation for each perk and each granted (user, perk) pair."""
    validated_perks = validate_perks(perks)
    perk_violations = validated_perks.selectExpr(
        "explode(broken_rules) AS rule_name",
        "bigint(NULL) AS user_id",
        "id AS perk_id",
        "1L AS row_count",
    )
    rules = _GRANT_RULES | {
        "pair_repeated": "user_id IS NOT NULL AND perk_id IS NOT NULL AND grant_rows > 1"
    }
    grant_violations = _lookup_foreign_keys(
        deduplicate_grants(grants), users, validated_perks, grants
    ).selectExpr(
        f"explode({matching_labels(rules)}) AS rule_name",
        "user_id",
        "perk_id",
        "grant_rows AS row_count",
    )
    return perk_violations.unionByName(grant_violations)


def _lookup_foreign_keys(
    df: DataFrame, users: DataFrame, validated_perks: DataFrame, grants: DataFrame
) -> DataFrame:
    user_lookup = with_formulas(users.select("user_id"), {"user_known": "true"})
    perk_lookup = validated_perks.selectExpr(
        "id AS perk_id", "size(broken_rules) = 0 AS perk_valid"
    )
    joined_df = lookup_join(
        df, user_lookup, "user_id", "left", spread_by="perk_id", keys_from=grants
    )
    return lookup_join(
        joined_df, perk_lookup, "perk_id", "left", spread_by="user_id", keys_from=grants
    )
