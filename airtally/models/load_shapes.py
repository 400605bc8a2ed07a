"""Clustering of the provinces' daily load shapes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from airtally.operators.common import sum_by_keys
from airtally.sinks.table import Table
from airtally.workspace import checkpoint_dataframe

HOURS = range(24)
# Stop iterating when at most this fraction of province-days would be reassigned to another cluster.
CONVERGENCE_THRESHOLD = 0.01


class LoadShapeClusters:
    """Groups province-days into four k-means clusters and stores the centroids in the ``means`` table.

    Clusters are initialised by each day's peak period: night, morning, afternoon or evening. Unlike
    MLlib's ``KMeans``, which only supports randomised initialisation, this is deterministic and
    never does worse than that simple grouping.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.means = Table(
            spark, path, "cluster int, members bigint, mean_shape array<double>"
        )

    def fit(self, orders: DataFrame) -> DataFrame:
        """Fit and write the centroids, and return each province-day with its cluster and squared distance."""
        shapes = checkpoint_dataframe(compute_daily_shapes(orders))
        cluster = col("busiest_quarter")
        centroids = _compute_centroids(shapes, cluster, cluster).collect()
        while centroids:
            nearest = _nearest_cluster(
                {row.cluster: row.mean_shape for row in centroids}
            )
            centroids = _compute_centroids(shapes, nearest, cluster).collect()
            if sum(row.moved for row in centroids) <= CONVERGENCE_THRESHOLD * sum(
                row.members for row in centroids
            ):
                break
            cluster = nearest
        self.means.replace(_compute_centroids(shapes, cluster, cluster))
        return (
            shapes.withColumn("cluster", cluster)
            .join(self.means.read(), "cluster")
            .selectExpr(
                "province",
                "day",
                "orders",
                "cluster",
                f"{_squared_distance_sql('mean_shape')} AS distance",
            )
        )


def compute_daily_shapes(orders: DataFrame) -> DataFrame:
    """Compute the 24 hourly order shares and the busiest six-hour period for each province and day."""
    hourly_counts_sql = ", ".join(
        f"sum(if(right(hour, 2) = '{hour:02d}', orders, 0))" for hour in HOURS
    )
    return (
        sum_by_keys(orders, ["province", "day", "hour"], "orders")
        .groupBy("province", "day")
        .agg(
            expr("sum(orders) AS orders"), expr(f"array({hourly_counts_sql}) AS counts")
        )
        .selectExpr(
            "*",
            "transform(array(1, 7, 13, 19), i -> aggregate(slice(counts, i, 6), 0L, (a, n) -> a + n)) AS quarters",
        )
        .selectExpr(
            "province",
            "day",
            "orders",
            "transform(counts, n -> n / orders) AS shape",
            "int(array_position(quarters, array_max(quarters))) - 1 AS busiest_quarter",
        )
    )


def _compute_centroids(
    shapes: DataFrame, cluster: Column, prev_cluster: Column
) -> DataFrame:
    """Return one row per cluster (at most four) with its size, centroid and number of newly assigned members."""
    return (
        shapes.select("shape", cluster.alias("cluster"), prev_cluster.alias("before"))
        .groupBy("cluster")
        .agg(
            expr("count(*) AS members"),
            expr("count_if(cluster != before) AS moved"),
            expr(
                f"array({', '.join(f'avg(shape[{hour}])' for hour in HOURS)}) AS mean_shape"
            ),
        )
    )


def _nearest_cluster(centroids: dict[int, list[float]]) -> Column:
    candidates = []
    for cluster, centroid in centroids.items():
        centroid_sql = f"array({', '.join(f'{share!r}D' for share in centroid)})"
        candidates.append(
            f"struct({_squared_distance_sql(centroid_sql)} AS distance, {cluster} AS cluster)"
        )
    return expr(f"array_min(array({', '.join(candidates)})).cluster")


def _squared_distance_sql(centroid_sql: str) -> str:
    return f"aggregate(zip_with(shape, {centroid_sql}, (a, b) -> (a - b) * (a - b)), 0D, (total, d) -> total + d)"
