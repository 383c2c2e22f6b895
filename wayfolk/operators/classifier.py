"""Train a classifier on existing tribe labels to predict the tribe of unlabelled users."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit

from wayfolk.functions.draws import uniform
from wayfolk.functions.formulas import double, to_named_columns, with_formulas
from wayfolk.operators.points import coordinate_columns, with_coordinates
from wayfolk.operators.scaling import Scaler
from wayfolk.sources.scratch import checkpoint

TEST_SHARE = 0.2


def classify(
    features: DataFrame, scaler: Scaler, labels: DataFrame, seed: int
) -> DataFrame:
    """Predict each user's tribe with multinomial logistic regression, holding out 20% of the labels for testing."""
    known_labels = labels.withColumnRenamed("cluster", "known_cluster")
    points = checkpoint(
        with_coordinates(features, scaler)
        .select("user_id", *coordinate_columns(scaler))
        .join(known_labels, "user_id", "left")
    )
    users = _with_train_test_split(points, seed).withColumn(
        "features", array_to_vector(array(*coordinate_columns(scaler)))
    )
    train_df = users.where("data_split = 'train'").withColumnRenamed(
        "known_cluster", "cluster"
    )

    clusters = sorted(
        cluster for (cluster,) in train_df.select("cluster").distinct().collect()
    )
    clusters_expr = f"CAST(array({', '.join(map(str, clusters))}) AS array<int>)"
    if len(clusters) > 1:
        indexed_train_df = train_df.selectExpr(
            "features", f"double(array_position({clusters_expr}, cluster) - 1) AS label"
        )
        users = (
            LogisticRegression(regParam=0.01, tol=1e-4, family="multinomial")
            .fit(indexed_train_df)
            .transform(users)
        )
    else:
        users = users.withColumn("prediction", lit(0))
    return users.selectExpr(
        "user_id",
        "known_cluster",
        "data_split",
        f"get({clusters_expr}, int(prediction)) AS predicted_cluster",
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy for the train and test splits."""
    by_split = predictions.where("known_cluster IS NOT NULL").groupBy("data_split")
    return by_split.agg(
        *to_named_columns(
            {
                "users": "count(*)",
                "accuracy": "avg(int(predicted_cluster <=> known_cluster))",
            }
        )
    )


def _with_train_test_split(users: DataFrame, seed: int) -> DataFrame:
    """Add ``data_split``. A quantile cutoff, unlike a fixed one, keeps the test share near 20% even on small inputs."""
    users_with_draw = with_formulas(
        users, {"draw": uniform(seed, "'split'", "user_id")}
    )
    quantile = expr(f"percentile_approx(draw, {double(1 - TEST_SHARE)})")
    ((cutoff,),) = (
        users_with_draw.where("known_cluster IS NOT NULL").agg(quantile).collect()
    )
    split_expr = f"if(known_cluster IS NULL, 'unlabelled', if(draw > {double(cutoff or 0)}, 'test', 'train'))"
    return with_formulas(users_with_draw, {"data_split": split_expr})
