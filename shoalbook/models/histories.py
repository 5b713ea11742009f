"""Build and cluster normalized profiles of recent catch histories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, greatest, lit, median, when

from shoalbook.analysis.points import SERIES_KEY
from shoalbook.operators.lineage import checkpoint
from shoalbook.operators.rows import filled

PERIOD_COLUMNS = ("p1", "p2", "p3", "p4", "p5")
PERIOD_YEARS = 5


def build_catch_profiles(points_df: DataFrame, first_year: int) -> DataFrame:
    """Return each series' median catch per period, normalized by its highest period median.

    Only series with a positive catch in every period are included.
    """
    period_starts = {
        name: first_year + index * PERIOD_YEARS
        for index, name in enumerate(PERIOD_COLUMNS)
    }

    def in_year_range(start_year: int, num_years: int) -> Column:
        return col("year").between(start_year, start_year + num_years - 1)

    return (
        points_df.filter(
            in_year_range(first_year, len(PERIOD_COLUMNS) * PERIOD_YEARS)
            & (col("quantity") > 0)
        )
        .groupBy(*SERIES_KEY)
        .agg(
            *(
                median(
                    when(in_year_range(start_year, PERIOD_YEARS), col("quantity"))
                ).alias(name)
                for name, start_year in period_starts.items()
            )
        )
        .filter(filled(*PERIOD_COLUMNS))
        .withColumns(
            {name: col(name) / greatest(*PERIOD_COLUMNS) for name in PERIOD_COLUMNS}
        )
    )


def cluster_profiles(profiles_df: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add a k-means ``cluster`` column, numbered from steepest decline to steepest increase."""
    profiles_df = checkpoint(profiles_df)
    if profiles_df.isEmpty():
        return profiles_df.withColumn("cluster", lit(0))
    features_df = VectorAssembler(
        inputCols=list(PERIOD_COLUMNS), outputCol="features"
    ).transform(profiles_df)
    # The default solver fails when there are fewer distinct profiles than clusters.
    model = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=1e-3, solver="row").fit(
        features_df
    )
    trends = [
        (centroid[-1] - centroid[0], index)
        for index, centroid in enumerate(model.clusterCenters())
    ]
    cluster_ranks = lit([sorted(trends).index(trend) for trend in trends])
    return model.transform(features_df).select(
        *profiles_df.columns, get(cluster_ranks, "prediction").alias("cluster")
    )
