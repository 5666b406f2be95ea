"""Train, save and apply small MLlib models. Features are stored in an array column named ``features``."""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.session import run_concurrently

KMEANS_SEEDS = [1, 2, 3]


def feature_array(*columns: Column) -> Column:
    """Assemble numeric and boolean columns into a feature array, filling nulls with 0."""
    return F.array(
        *(F.coalesce(column.cast("double"), F.lit(0.0)) for column in columns)
    ).alias("features")


def log_odds(positives: Column, negatives: Column) -> Column:
    """Return the log odds with add-one smoothing, which shrinks small samples towards 0."""
    return F.log((positives + 1) / (negatives + 1))


def holdout_start(df: DataFrame, time_col: str) -> Column:
    """Return the holdout cutoff, 75% of the way through the time range. Earlier rows are used for training."""
    earliest, latest = df.agg(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    return F.timestamp_micros(
        F.lit(0 if latest is None else latest - (latest - earliest) // 4)
    )


def train_classifier(
    train_df: DataFrame, label_col: str, num_features: int, path: str
) -> None:
    """Fit a logistic regression model to predict the boolean ``label_col`` and save it to ``path``."""
    estimator = LogisticRegression(
        family="binomial", maxIter=30, regParam=1e-3, tol=1e-4, weightCol="weight"
    )
    estimator.fit(_build_training_set(train_df, label_col, num_features)).save(path)


def with_probability(df: DataFrame, output_col: str, path: str) -> DataFrame:
    """Add the positive-class probability predicted by the classifier saved at ``path``."""
    model = LogisticRegressionModel.load(path).setProbabilityCol("_chances")
    scored = model.transform(_vectorize_features(df)).withColumn(
        output_col, vector_to_array("_chances")[1]
    )
    return scored.select(*df.columns, output_col).drop("features")


def train_regression(
    train_df: DataFrame, label_col: str, num_features: int, path: str, weight: Column
) -> None:
    """Fit a weighted linear regression model to predict ``label_col`` and save it to ``path``."""
    estimator = LinearRegression(solver="normal", regParam=1e-2, weightCol="weight")
    estimator.fit(_build_training_set(train_df, label_col, num_features, weight)).save(
        path
    )


def with_prediction(df: DataFrame, output_col: str, path: str) -> DataFrame:
    """Add the value predicted by the regression model saved at ``path``."""
    return (
        LinearRegressionModel.load(path)
        .setPredictionCol(output_col)
        .transform(_vectorize_features(df))
        .drop("features")
    )


def with_cluster(df: DataFrame, output_col: str, k: int) -> DataFrame:
    """Add each row's k-means cluster from the lowest-cost of several runs. Identical features share a cluster."""
    if df.isEmpty():
        return df.withColumn(output_col, F.lit(0)).drop("features")
    points = _vectorize_features(df)

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than clusters.
        estimator = KMeans(
            k=k,
            seed=seed,
            initSteps=k,
            maxIter=50,
            solver="row",
            predictionCol=output_col,
        )
        return estimator.fit(points)

    models = run_concurrently(
        df.sparkSession, *(partial(fit, seed) for seed in KMEANS_SEEDS)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))


def _build_training_set(
    df: DataFrame, label_col: str, num_features: int, weight: Column | float = 1.0
) -> DataFrame:
    """Build the training set, adding a weak neutral prior so that empty or single-class input still yields a model."""
    prior = df.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double"),
        F.array_repeat(F.lit(0.0), num_features),
        F.lit(1e-3),
    )
    weighted = df.select(
        F.col(label_col).cast("double").alias("label"),
        "features",
        F.lit(weight).alias("weight"),
    )
    return _vectorize_features(weighted.union(prior))
