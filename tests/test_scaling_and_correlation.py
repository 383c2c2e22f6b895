"""Tests that scaling and correlation match pandas, including constant columns and missing values."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.comparing import rows
from wayfolk.operators.correlation import Correlations
from wayfolk.operators.scaling import Scaler

FEATURES = ["base", "mirror", "gappy", "noise", "flat", "absent"]


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(0)
    base = rng.normal(1e6, 3, 300)
    partly_missing = np.where(
        rng.random(300) < 0.3, np.nan, base + rng.normal(0, 1, 300)
    )
    columns = [
        base,
        -2 * base,
        partly_missing,
        rng.exponential(1e-5, 300),
        np.full(300, 0.1),
        np.full(300, np.nan),
    ]
    return pd.DataFrame(dict(zip(FEATURES, columns)))


@pytest.fixture(scope="module")
def frame(spark, values):
    return spark.createDataFrame(pa.Table.from_pandas(values))


def test_scaler_uses_range_and_population_stddev(frame, values):
    scaler = Scaler.fit(frame, FEATURES)
    scaled = scaler.with_z_scores(scaler.with_min_max(frame)).toArrow().to_pandas()
    for name in FEATURES[:4]:
        column = values[name]
        np.testing.assert_allclose(
            scaled[f"scaled_{name}"],
            (column - column.min()) / (column.max() - column.min()),
        )
        np.testing.assert_allclose(
            scaled[f"{name}_zscaled"],
            (column - column.mean()) / column.std(ddof=0),
            atol=1e-8,
        )
    assert (scaled[["scaled_flat", "flat_zscaled"]] == 0).all(axis=None)
    assert scaled[["scaled_absent", "absent_zscaled"]].isna().all(axis=None)
    assert scaler.spreads["flat"].std_value == 0


def test_scaler_round_trips_through_parquet(spark, frame, tmp_path):
    scaler = Scaler.fit(frame, FEATURES)
    scaler.to_frame(spark).write.parquet(str(tmp_path / "scaler"))
    assert (
        Scaler.from_frame(spark.read.parquet(str(tmp_path / "scaler")), FEATURES)
        == scaler
    )


def test_correlations_use_pairwise_complete_rows(frame, values):
    r = Correlations.fit(frame, FEATURES).r
    matrix = np.array([[r[a, b] for b in FEATURES] for a in FEATURES], dtype=float)
    np.testing.assert_allclose(matrix[:4, :4], values[FEATURES[:4]].corr(), atol=1e-9)
    assert np.isnan(matrix[4:]).all()
    assert np.nanmax(np.abs(matrix)) == 1


def test_pruning_ignores_correlations_with_dropped_features(spark):
    coefficients = {
        "ab": -0.9,
        "bc": 0.95,
        "ac": 0.8,
        "ad": 0.85,
        "cd": 0.99,
        "bd": None,
    }
    correlations = Correlations(
        "abcd", {tuple(pair): r for pair, r in coefficients.items()}
    )
    assert rows(correlations.pruning(spark, "abcde")) == [
        ("a", True, None, None),
        ("b", False, "a", 0.9),
        ("c", True, None, None),
        ("d", False, "a", 0.85),
        ("e", True, None, None),
    ]
    ranked_pairs = correlations.high_pairs(spark).orderBy("pair_rank").collect()
    assert [row.feature_a + row.feature_b for row in ranked_pairs] == [
        "cd",
        "bc",
        "ab",
        "ad",
    ]
