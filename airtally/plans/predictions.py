"""Models trained on earlier landed orders and evaluated on later ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airtally.models import outcomes
from airtally.models.forecast import forecast_hourly_orders
from airtally.models.load_shapes import LoadShapeClusters
from airtally.plans.inputs import read_landed_orders, read_orders_with_province
from airtally.workspace import new_workspace_path

FIRST_SCORED_DAY = "20240304"
FIRST_FORECAST_DAY = "20240308"


def _split_train_test(
    spark: SparkSession, data_dir: str, day: str
) -> tuple[DataFrame, DataFrame]:
    """Drop duplicate rows and split orders into a training set (before ``day``) and a test set (``day`` onward)."""
    columns = [
        "record_id",
        "day",
        "province_code",
        "fee",
        "request_time",
        "succeeded",
        "duration_ms",
    ]
    orders = read_landed_orders(spark, data_dir).select(columns).distinct()
    return orders.filter(col("day") < day), orders.filter(col("day") >= day)


def failure_risk_model(
    spark: SparkSession, data_dir: str, first_day: str = FIRST_SCORED_DAY
) -> DataFrame:
    """Train on orders before ``first_day`` and predict the failure probability of each remaining order."""
    train_df, test_df = _split_train_test(spark, data_dir, first_day)
    model_path = new_workspace_path(spark, "failure-model")
    outcomes.train_failure_risk(train_df, model_path)
    return outcomes.with_failure_risk(test_df, model_path).selectExpr(
        "record_id", "1 - succeeded AS failed", "risk"
    )


def duration_model(
    spark: SparkSession, data_dir: str, first_day: str = FIRST_SCORED_DAY
) -> DataFrame:
    """Train on orders before ``first_day`` and predict the duration of each remaining order."""
    train_df, test_df = _split_train_test(spark, data_dir, first_day)
    model_path = new_workspace_path(spark, "duration-model")
    outcomes.train_duration(train_df, model_path)
    predictions = outcomes.with_predicted_duration(test_df, model_path)
    return predictions.selectExpr(
        "record_id", "duration_ms AS actual_ms", "predicted_ms"
    )


def hourly_order_forecast(
    spark: SparkSession, data_dir: str, first_day: str = FIRST_FORECAST_DAY
) -> DataFrame:
    """Return forecast and actual hourly order counts per province for three days starting on ``first_day``."""
    return forecast_hourly_orders(read_orders_with_province(spark, data_dir), first_day)


def province_load_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each province-day to one of four clusters based on its daily load shape."""
    return LoadShapeClusters(spark, new_workspace_path(spark, "load-shapes")).fit(
        read_orders_with_province(spark, data_dir)
    )
