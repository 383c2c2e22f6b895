"""Min-max and z-score scaling with parameters that can be persisted and applied to new users.

MLlib's scalers would produce different segments: they scale constant columns to 0.5,
use the sample standard deviation and cannot preserve nulls.
"""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wayfolk.functions.dates import day
from wayfolk.functions.formulas import double, to_named_columns, with_formulas
from wayfolk.sources.literals import create_literal_df

SCALER_SCHEMA = (
    "feature string, value_count bigint, null_count bigint, "
    "min_value double, max_value double, mean_value double, std_value double"
)

_STATISTICS = {
    "value_count": "count(value)",
    "null_count": "count(*) - count(value)",
    "min_value": "min(value)",
    "max_value": "max(value)",
    "mean_value": "avg(value)",
    "std_value": "if(min(value) = max(value), 0D, stddev_pop(value))",
}

# Values within this relative tolerance differ only by floating-point error; scaling them would amplify noise.
_ROUNDING_TOLERANCE = 1e-13


def min_max_name(feature: str) -> str:
    """Return the name of a feature's min-max scaled column."""
    return f"scaled_{feature}"


def z_score_name(feature: str) -> str:
    """Return the name of a feature's z-score column."""
    return f"{feature}_zscaled"


def aggregate_per_feature(
    df: DataFrame,
    features: Sequence[str],
    agg_exprs: Mapping[str, str],
    by: Sequence[str] = (),
    name: str = "feature",
) -> DataFrame:
    """Unpivot features into a ``value`` column and apply ``agg_exprs`` per feature and ``by`` group.

    Groups by feature index and resolves names afterwards to avoid hashing a string for every value.
    """
    value_exprs = ", ".join(f"double({feature})" for feature in features)
    unpivoted_df = df.selectExpr(
        "*", f"posexplode(array({value_exprs})) AS (_place, value)"
    )
    aggregated_df = unpivoted_df.groupBy(*by, "_place").agg(
        *to_named_columns(agg_exprs)
    )
    return aggregated_df.selectExpr(
        *by, f"array({', '.join(map(repr, features))})[_place] AS {name}", *agg_exprs
    )


@dataclass(frozen=True)
class FeatureStats:
    """A feature's null count and the summary statistics of its non-null values."""

    value_count: int = 0
    null_count: int = 0
    min_value: float | None = None
    max_value: float | None = None
    mean_value: float | None = None
    std_value: float | None = None

    @property
    def varies(self) -> bool:
        """Whether the feature's range exceeds the floating-point tolerance."""
        if not self.value_count:
            return False
        return self.max_value - self.min_value > _ROUNDING_TOLERANCE * max(
            abs(self.min_value), abs(self.max_value)
        )


@dataclass(frozen=True)
class Scaler:
    """Per-feature scaling parameters. Nulls are preserved and constant features are scaled to 0."""

    spreads: Mapping[str, FeatureStats]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Compute feature statistics in a single pass, collecting one row per feature to the driver."""
        return cls.from_frame(
            aggregate_per_feature(df, features, _STATISTICS), features
        )

    @classmethod
    def from_frame(cls, stats_df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Load a scaler from a DataFrame in the format produced by ``to_frame``."""
        stats_by_feature = {
            feature: FeatureStats(*values) for feature, *values in stats_df.collect()
        }
        return cls(
            {
                feature: stats_by_feature.get(feature, FeatureStats())
                for feature in features
            }
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the scaling parameters as a DataFrame with one row per feature."""
        rows = [(feature, *astuple(stats)) for feature, stats in self.spreads.items()]
        return create_literal_df(spark, rows, SCALER_SCHEMA)

    @property
    def features(self) -> list[str]:
        """The feature names, in order."""
        return list(self.spreads)

    def only(self, features: Sequence[str]) -> "Scaler":
        """Return a scaler restricted to the given features."""
        return Scaler({feature: self.spreads[feature] for feature in features})

    def min_max(self, feature: str) -> str:
        """Return a SQL expression that maps the feature's fitted range to [0, 1]."""
        stats = self.spreads[feature]
        if not stats.varies:
            return _zero_unless_null(feature)
        return f"(({feature} - {double(stats.min_value)}) / {double(stats.max_value - stats.min_value)})"

    def z_score(self, feature: str) -> str:
        """Return a SQL expression that standardises the feature to mean 0 and population variance 1."""
        stats = self.spreads[feature]
        if not stats.varies:
            return _zero_unless_null(feature)
        return f"(({feature} - {double(stats.mean_value)}) / {double(stats.std_value)})"

    def with_min_max(self, df: DataFrame) -> DataFrame:
        """Add ``scaled_<feature>`` for every feature."""
        return with_formulas(
            df,
            {min_max_name(feature): self.min_max(feature) for feature in self.spreads},
        )

    def with_z_scores(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_zscaled`` for every feature."""
        return with_formulas(
            df,
            {z_score_name(feature): self.z_score(feature) for feature in self.spreads},
        )


@dataclass(frozen=True)
class ScalerPerDay:
    """Min-max scaler with separate parameters for each date in ``column``."""

    column: str
    spreads: Mapping[tuple[date, str], FeatureStats]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], date_col: str
    ) -> "ScalerPerDay":
        """Compute feature statistics in a single pass, collecting one row per date and feature to the driver."""
        rows = aggregate_per_feature(df, features, _STATISTICS, [date_col]).collect()
        return cls(
            date_col,
            {(dt, feature): FeatureStats(*values) for dt, feature, *values in rows},
        )

    def min_max(self, feature: str) -> str:
        """Return a SQL expression that maps the feature's fitted range for each date to [0, 1]."""
        scalers = {
            dt: Scaler({feature: stats})
            for (dt, name), stats in self.spreads.items()
            if name == feature
        }
        cases = (
            f"if({self.column} = {day(dt)}, {scaler.min_max(feature)}, NULL)"
            for dt, scaler in scalers.items()
        )
        return f"coalesce({', '.join([*cases, 'double(NULL)'])})"


def _zero_unless_null(feature: str) -> str:
    return f"if({feature} IS NULL, NULL, 0D)"
