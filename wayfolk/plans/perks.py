"""Jobs that maintain the perk database and assign perks to users."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wayfolk.concurrency import run_concurrently
from wayfolk.functions.dates import midnight_literal
from wayfolk.operators import (
    activity,
    incremental,
    metrics,
    perk_offers,
    perk_sheet,
    redemption,
)
from wayfolk.operators.joins import lookup_join
from wayfolk.operators.redemption import RedemptionModel
from wayfolk.plans.stages import StagedPipeline
from wayfolk.settings import DEFAULT_SETTINGS, Settings
from wayfolk.sources import Outputs, Warehouse
from wayfolk.sources.scratch import materialize

FIRST_TEST_DAY = date(2023, 6, 1)


def perk_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalogue from the staff-maintained perk sheet, with perk codes and Yes/No flags."""
    return perk_sheet.build_catalogue(Warehouse(spark, data_dir).perks)


def perk_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all perk database constraint violations in the perk sheet and grants."""
    tables = Warehouse(spark, data_dir)
    return perk_sheet.find_violations(tables.perks, tables.perk_grants, tables.users)


def perk_database_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid rows into ``perks`` and ``user_perks``, and quarantine rows that violate a constraint.

    All tables are replaced in one atomic release; read them through ``Outputs.released("perk_database")``.
    Returns ``user_perks`` with each perk's name.
    """
    tables = Warehouse(spark, data_dir)
    sheet = materialize(perk_sheet.validate_perks(tables.perks))
    grants = materialize(
        perk_sheet.validate_grants(tables.perk_grants, tables.users, sheet)
    )
    with Outputs(spark, output_dir).releasing("perk_database") as database:
        perks, user_perks, _, _ = run_concurrently(
            spark,
            lambda: database.table("perks").replace(
                perk_sheet.filter_valid_perks(sheet)
            ),
            lambda: database.table("user_perks").replace(
                perk_sheet.deduplicate_grants(grants.where("reason IS NULL"))
            ),
            lambda: database.table("perk_quarantine").replace(
                sheet.where("size(broken_rules) > 0")
            ),
            lambda: database.table("grant_quarantine").replace(
                grants.where("reason IS NOT NULL")
            ),
        )
    perk_names = perks.selectExpr("id AS perk_id", "name AS perk_name")
    joined_df = lookup_join(user_perks, perk_names, "perk_id", spread_by="user_id")
    return joined_df.select(
        "user_id", "perk_id", "perk_name", "granted_at", "grant_rows"
    )


def user_perk_assignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Assign each active, labelled user all of their tribe's perks, and persist the assignments."""
    tables = Warehouse(spark, data_dir)
    assignments = _assign_perks(tables, tables.perks, settings).select(
        "user_id", "perk_id", "cluster", "perk_name"
    )
    return (
        Outputs(spark, output_dir)
        .within("perk_assignment")
        .table("user_perks")
        .replace(assignments)
    )


def standard_perk_offers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Offer each active, labelled user their tribe's four perks from the standard programme.

    This is the default assignment for a site that does not have its own perk sheet yet.
    """
    offers = _assign_perks(
        Warehouse(spark, data_dir),
        perk_sheet.build_catalogue(perk_sheet.build_standard_sheet(spark)),
        settings,
    )
    return offers.select(
        "user_id",
        "perk_id",
        "cluster",
        "perk_name",
        "perk_code",
        "category",
        *perk_sheet.APPLIES_TO,
    )


def user_perks_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge tribe perk assignments into users' existing perks without creating duplicate grants.

    Each run first upserts the source grants into the target table. Returns every user-perk pair with its merge
    action: ``inserted``, ``confirmed`` (existing and assigned) or ``kept`` (existing only).
    """
    tables = Warehouse(spark, data_dir)
    key_columns = ["user_id", "perk_id"]
    target_table = (
        Outputs(spark, output_dir)
        .within("held_perks")
        .keyed("user_perks", *key_columns)
    )
    grants = perk_sheet.deduplicate_grants(
        tables.perk_grants.dropna(subset=key_columns)
    ).drop("grant_rows")
    if target_table.exists():
        incremental.merge(target_table, grants)
    else:
        target_table.publish(grants)

    assignments = _assign_perks(tables, tables.perks, settings).selectExpr(
        *key_columns, "true AS assigned"
    )
    joined_df = (
        target_table.read()
        .selectExpr("*", "true AS held")
        .join(assignments, key_columns, "full")
    )
    merged_df = materialize(
        joined_df.selectExpr(
            *key_columns,
            f"if(held, granted_at, {midnight_literal(settings.as_of)}) AS granted_at",
            "CASE WHEN held AND assigned THEN 'confirmed' WHEN held THEN 'kept' ELSE 'inserted' END AS merge_action",
        )
    )
    target_table.upsert(
        merged_df.where("merge_action = 'inserted'").drop("merge_action")
    )
    return merged_df


def perk_eligibility(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate users' eligibility for their tribe's perks on the as-of date, by status, dates and minimum spend."""
    tables = Warehouse(spark, data_dir)
    return perk_offers.evaluate_eligibility(
        _compute_member_spend(tables, settings), tables.perks, settings.as_of
    ).drop("quantity_available")


def perk_stock_allocation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate each perk's limited stock to eligible users, highest spenders first."""
    tables = Warehouse(spark, data_dir)
    eligibility_df = perk_offers.evaluate_eligibility(
        materialize(_compute_member_spend(tables, settings)),
        tables.perks,
        settings.as_of,
    )
    return perk_offers.allocate_stock(eligibility_df)


def perk_cost_by_tribe(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the cost of granting all members their tribe's perks, compared with their spend."""
    tables = Warehouse(spark, data_dir)
    return perk_offers.compute_programme_cost(
        _compute_member_spend(tables, settings), tables.perks
    )


def perk_redemption_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the redemption rate and cost per redemption for each perk and tribe."""
    tables = Warehouse(spark, data_dir)
    return redemption.summarise_redemptions(
        tables.perk_grants, tables.users, tables.tribe_labels, tables.perks
    )


def perk_redemption_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    first_test_day: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Train a redemption probability model on grants before ``first_test_day``, and score the later grants.

    Writes a report comparing the model on the test set with a baseline redemption rate per perk and tribe.
    """
    pipeline = StagedPipeline(spark, data_dir, output_dir, settings)
    tables = pipeline.tables
    features, scaler = pipeline.features_and_scaler
    user_features = redemption.build_user_features(
        features, scaler, tables.tribe_labels
    )
    examples = redemption.build_examples(
        tables.perk_grants, user_features, redemption.build_perk_features(tables.perks)
    )
    train_df, test_df = redemption.split_by_time(examples, first_test_day)
    model = RedemptionModel.fit(train_df, scaler)
    predictions = model.predict(test_df)
    pipeline.outputs.report("redemption_quality", redemption.quality(predictions))
    return predictions.select("user_id", "perk_id", "probability").distinct()


def perk_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    per_user: int = 3,
) -> DataFrame:
    """Recommend the perks each active user is most likely to redeem, excluding those already granted.

    Only valid perks that are available on the as-of date are recommended.
    """
    pipeline = StagedPipeline(spark, data_dir, output_dir, settings)
    tables = pipeline.tables
    features, scaler = pipeline.features_and_scaler
    user_features = redemption.build_user_features(
        features, scaler, tables.tribe_labels
    )
    train_df = redemption.build_examples(
        tables.perk_grants, user_features, redemption.build_perk_features(tables.perks)
    )
    model = RedemptionModel.fit(train_df, scaler)
    available_perks = perk_offers.filter_available_perks(tables.perks, settings.as_of)
    return redemption.recommend_perks(
        model,
        user_features,
        redemption.build_perk_features(available_perks),
        tables.perk_grants,
        per_user,
    )


def _assign_perks(tables: Warehouse, perks: DataFrame, settings: Settings) -> DataFrame:
    members = activity.tribe_members(
        tables.tribe_labels, tables.users, tables.sessions, settings
    )
    return perk_offers.join_tribe_perks(members, perks, keys_from=tables.tribe_labels)


def _compute_member_spend(tables: Warehouse, settings: Settings) -> DataFrame:
    user_metrics = metrics.compute_user_metrics(
        tables, metrics.SPENDING_METRICS, settings
    )
    return user_metrics.select("user_id", "total_usd_spent").join(
        tables.tribe_labels, "user_id"
    )
