"""Predict a top-up's failure risk and duration from its request.

Both models use the province code, hour of day and fee band as features. Orders with the same features
are aggregated into weighted training rows, so the cost of a solver iteration is independent of traffic.
Feature hashing avoids the need for a list of codes and gives an unseen code the average effect.
"""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, hour

from airtally.functions.numbers import fee_band
from airtally.operators.timeseries import HAS_PLAUSIBLE_DURATION
from airtally.workspace import checkpoint_dataframe

FEATURE_COLUMNS = ["province_code", "hour_of_day", "fee_band"]
NUM_HASHED_FEATURES = 2**16
# L2 penalty in units of orders: it shrinks the coefficients of rare features and weakens as traffic grows.
REGULARISATION_STRENGTH = 3.0
SOLVER_PARAMS = {
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 30,
    "tol": 1e-4,
}


def train_failure_risk(orders: DataFrame, path: str) -> None:
    """Fit a logistic regression for order failure and save it to ``path``, which must not exist."""
    grouped_orders = (
        _with_features(orders)
        .groupBy(*FEATURE_COLUMNS, expr("1D - succeeded AS label"))
        .agg(expr("count(*) AS weight"))
    )
    _fit_and_save(LogisticRegression(**SOLVER_PARAMS), grouped_orders, path)


def with_failure_risk(orders: DataFrame, path: str) -> DataFrame:
    """Add ``risk``, the failure probability predicted by the model saved at ``path``."""
    predictions = PipelineModel.load(path).transform(_with_features(orders))
    return predictions.select(
        *orders.columns, vector_to_array(col("probability"))[1].alias("risk")
    )


def train_duration(orders: DataFrame, path: str) -> None:
    """Fit a linear regression for log duration and save it to ``path``, which must not exist.

    The log scale makes effects multiplicative and dampens stalled orders, so the model predicts the typical duration.
    """
    grouped_orders = (
        _with_features(orders.filter(HAS_PLAUSIBLE_DURATION))
        .groupBy(*FEATURE_COLUMNS)
        .agg(expr("avg(ln(duration_ms)) AS label"), expr("count(*) AS weight"))
    )
    _fit_and_save(
        LinearRegression(solver="l-bfgs", **SOLVER_PARAMS), grouped_orders, path
    )


def with_predicted_duration(orders: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_ms``, the duration predicted by the model saved at ``path``."""
    predictions = PipelineModel.load(path).transform(_with_features(orders))
    return predictions.select(*orders.columns, exp("prediction").alias("predicted_ms"))


def _with_features(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {"hour_of_day": hour("request_time"), "fee_band": fee_band("fee")}
    )


def _fit_and_save(estimator: Estimator, grouped_orders: DataFrame, path: str) -> None:
    # Two low-weight rows with null features keep the fit well defined if labels are constant or the input is empty.
    prior_rows = grouped_orders.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "0.01D AS weight"
    )
    training_data = checkpoint_dataframe(
        grouped_orders.unionByName(prior_rows, allowMissingColumns=True)
    )
    (total_weight,) = training_data.agg(F.sum("weight")).first()
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=FEATURE_COLUMNS,
        categoricalCols=FEATURE_COLUMNS,
        outputCol="features",
    )
    Pipeline(
        stages=[hasher, estimator.setRegParam(REGULARISATION_STRENGTH / total_weight)]
    ).fit(training_data).save(path)
