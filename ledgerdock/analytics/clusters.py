"""Customer clustering by purchasing behaviour."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerdock.analytics.rankings import compute_rfm_metrics
from ledgerdock.functions.measures import as_double


def cluster_customers(
    ledger: DataFrame, n_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Return each customer's recency, frequency and revenue with a zero-based k-means `cluster`.

    Frequency and revenue are log-transformed and all three features are standardized, so that
    neither outliers nor differences in scale dominate the clustering.
    """
    rfm = compute_rfm_metrics(ledger).withColumn("revenue", as_double("revenue"))
    if rfm.isEmpty():
        return rfm.withColumn("cluster", F.lit(0))
    features = F.expr(
        "array(double(recency_days), log1p(frequency), log1p(greatest(revenue, 0)))"
    )
    features_df = rfm.withColumn("point", array_to_vector(features))
    stages = [
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=n_clusters, seed=seed, tol=0.02, maxIter=50, predictionCol="cluster"),
    ]
    model = Pipeline(stages=stages).fit(features_df)
    return model.transform(features_df).select(*rfm.columns, "cluster")
