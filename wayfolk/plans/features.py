"""Jobs that build, scale and check the segmentation features.

When ``output_dir`` is set, the jobs reuse one persisted feature table until the logs or settings change.
"""

from pyspark.sql import DataFrame, SparkSession

from wayfolk.operators import profiles
from wayfolk.operators.correlation import HIGH_CORRELATION, Correlations
from wayfolk.operators.features import BEHAVIOUR_FEATURES, FEATURES
from wayfolk.plans.stages import Z_SCORE_SCHEMA, StagedPipeline
from wayfolk.settings import DEFAULT_SETTINGS, Settings
from wayfolk.sources import Outputs


def feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the 17 unscaled features for each active user. Only age can be null."""
    return StagedPipeline(spark, data_dir, output_dir, settings).features


def feature_scaler_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and persist the feature scaling parameters so that new users can be scaled consistently."""
    pipeline = StagedPipeline(spark, data_dir, output_dir, settings)
    _, scaler = pipeline.features_and_scaler
    return pipeline.outputs.table("feature_scaler").replace(scaler.to_frame(spark))


def features_minmax(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Min-max scale each feature to the range [0, 1]."""
    features, scaler = StagedPipeline(
        spark, data_dir, output_dir, settings
    ).features_and_scaler
    return scaler.with_min_max(features).drop(*FEATURES)


def features_zscore(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Standardise the features to z-scores so that they have equal weight in clustering."""
    features, scaler = StagedPipeline(
        spark, data_dir, output_dir, settings
    ).features_and_scaler
    return scaler.with_z_scores(features).drop(*FEATURES)


def feature_correlation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the pairwise correlations of the 16 behavioural features."""
    return Correlations.fit(
        feature_table(spark, data_dir, output_dir, settings), BEHAVIOUR_FEATURES
    ).matrix(spark)


def high_correlation_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    threshold: float = HIGH_CORRELATION,
) -> DataFrame:
    """List highly correlated feature pairs from a CSV export of the z-scores, and write the full correlation matrix."""
    outputs = Outputs(spark, output_dir)
    z_scores = features_zscore(spark, data_dir, output_dir, settings)
    exported_df = outputs.csv("correlated_z_scores", Z_SCORE_SCHEMA).replace(z_scores)
    correlations = Correlations.fit(
        exported_df.toDF("user_id", *FEATURES), BEHAVIOUR_FEATURES
    )
    outputs.report("correlation_matrix", correlations.square(spark))
    return correlations.high_pairs(spark, threshold)


def feature_pruning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    threshold: float = HIGH_CORRELATION,
) -> DataFrame:
    """Flag features to drop before clustering because they correlate highly with an earlier retained feature."""
    correlations = Correlations.fit(
        feature_table(spark, data_dir, output_dir, settings), BEHAVIOUR_FEATURES
    )
    return correlations.pruning(spark, FEATURES, threshold)


def top_bargain_hunters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    places: int = 100,
) -> DataFrame:
    """Rank the top users by flight and hotel bargain hunter index, for deal targeting."""
    return profiles.rank_top_hunters(
        feature_table(spark, data_dir, output_dir, settings), places
    )
