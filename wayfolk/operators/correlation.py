"""Detect redundant features. Highly correlated features overweight the same behaviour in clustering."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession

from wayfolk.functions.formulas import to_named_columns
from wayfolk.operators.scaling import aggregate_per_feature
from wayfolk.sources.literals import create_literal_df

# Features whose absolute correlation exceeds this are redundant.
HIGH_CORRELATION = 0.8


@dataclass(frozen=True)
class Correlations:
    """Pearson's r for every ordered pair of features; None where either is constant."""

    features: Sequence[str]
    r: Mapping[tuple[str, str], float | None]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Correlations":
        """Compute each pairwise correlation over the rows where both values are non-null.

        One pass computes all moments and collects one row per feature. If a feature has nulls, a second pass
        recomputes the other features' sums of squares over its non-null rows. Spark's built-in ``corr`` would
        fail on a constant feature, and MLlib's on a null.
        """
        products, features_with_nulls = _sum_centred_products(df, features)
        non_constant = [
            feature for feature in features if (feature, feature) in products
        ]
        sum_squares = {
            (a, b): products[a, a] for a in non_constant for b in non_constant
        }
        if features_with_nulls:
            pairwise_rows = aggregate_per_feature(
                df,
                non_constant,
                {f"beside_{b}": f"regr_sxx({b}, value)" for b in features_with_nulls},
            ).collect()
            sum_squares |= {
                (row["feature"], b): row[f"beside_{b}"]
                for row in pairwise_rows
                for b in features_with_nulls
            }

        r = {}
        for a, b in combinations_with_replacement(features, 2):
            r[a, b] = r[b, a] = None
            if sum_squares.get((a, b)) and sum_squares.get((b, a)):
                denominator = math.sqrt(sum_squares[a, b] * sum_squares[b, a])
                r[a, b] = r[b, a] = (
                    1.0 if a == b else max(-1.0, min(1.0, products[a, b] / denominator))
                )
        return cls(features, r)

    def matrix(self, spark: SparkSession) -> DataFrame:
        """Return the correlation matrix in long format, with one row per ordered pair."""
        rows = [(a, b, self.r[a, b]) for a in self.features for b in self.features]
        return create_literal_df(
            spark, rows, "feature_a string, feature_b string, r double"
        )

    def square(self, spark: SparkSession) -> DataFrame:
        """Return the correlation matrix in wide format, with one row and one column per feature."""
        rows = [(a, *(self.r[a, b] for b in self.features)) for a in self.features]
        return create_literal_df(
            spark,
            rows,
            ", ".join(["feature string", *(f"{b} double" for b in self.features)]),
        )

    def high_pairs(
        self, spark: SparkSession, threshold: float = HIGH_CORRELATION
    ) -> DataFrame:
        """Return the unordered pairs above the threshold, ranked by descending absolute correlation."""
        pairs = [
            (a, b, self._strength(a, b)) for a, b in combinations(self.features, 2)
        ]
        correlated_pairs = sorted(
            (pair for pair in pairs if pair[2] > threshold),
            key=lambda pair: (-round(pair[2], 9), pair[:2]),
        )
        rows = [(*pair, rank) for rank, pair in enumerate(correlated_pairs, start=1)]
        return create_literal_df(
            spark,
            rows,
            "feature_a string, feature_b string, abs_r double, pair_rank int",
        )

    def redundant(self, threshold: float = HIGH_CORRELATION) -> dict[str, str]:
        """Map each feature to drop to the first retained feature it is highly correlated with."""
        dropped = {}
        for earlier, later in combinations(self.features, 2):
            if earlier not in dropped and self._strength(earlier, later) > threshold:
                dropped.setdefault(later, earlier)
        return dropped

    def pruning(
        self,
        spark: SparkSession,
        features: Sequence[str],
        threshold: float = HIGH_CORRELATION,
    ) -> DataFrame:
        """Report whether each of ``features`` is kept or dropped. Features not included in the fit are kept."""
        dropped = self.redundant(threshold)
        rows = [
            (
                (name, False, dropped[name], self._strength(dropped[name], name))
                if name in dropped
                else (name, True, None, None)
            )
            for name in features
        ]
        return create_literal_df(
            spark,
            rows,
            "feature string, kept boolean, dropped_for string, abs_r double",
        )

    def _strength(self, a: str, b: str) -> float:
        return abs(self.r[a, b] or 0.0)


def _sum_centred_products(
    df: DataFrame, features: Sequence[str]
) -> tuple[dict[tuple[str, str], float], list[str]]:
    """Return the centred cross-product sums for all pairs of non-constant features, and which of them have nulls.

    Each feature is paired with the next ``n // 2`` features in a circular list, so few pairs are summed twice.
    """
    circular_features = [*features, *features]
    offsets = range(len(features) // 2 + 1)
    struct_exprs = (
        f"struct({i} AS place, {', '.join(f'double({circular_features[i + offset]}) AS value{offset}' for offset in offsets)})"
        for i in range(len(features))
    )
    agg_exprs = {
        "varies": "min(value0) < max(value0)",
        "has_nulls": "count(value0) < count(*)",
    }
    agg_exprs |= {
        f"products{offset}": f"regr_sxy(value{offset}, value0)" for offset in offsets
    }
    feature_stats = (
        df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
        .groupBy("place")
        .agg(*to_named_columns(agg_exprs))
    )
    rows = feature_stats.where("varies").collect()
    products = {
        (circular_features[row.place], circular_features[row.place + offset]): row[
            f"products{offset}"
        ]
        for row in rows
        for offset in offsets
    }
    transposed = {(b, a): total for (a, b), total in products.items()}
    return transposed | products, [
        circular_features[row.place] for row in rows if row.has_nulls
    ]
