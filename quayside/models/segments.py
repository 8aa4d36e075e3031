"""Cluster buyers by shipment count, payment security and document compliance."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.trade import requires_lc
from quayside.models.features import MAX_SOLVER_ITERATIONS
from quayside.operators.grain import join_logistics_flags
from quayside.scaling.concurrency import run_concurrently
from quayside.sources.workspace import materialize

# K-means converges once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.02


def segment_buyers(
    trading: DataFrame, logistics: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each buyer's shipment count, LC share, deficient share and k-means ``segment``.

    The features are the log shipment count and the two shares, all standardised. The best of ``num_runs``
    initialisations is used, and segments are numbered in ascending order of deficient share.
    """
    buyers = materialize(
        join_logistics_flags(
            trading.where(F.col("counterparty_id").isNotNull()), logistics
        )
        .groupBy("counterparty_id")
        .agg(
            F.count("*").alias("shipments"),
            (F.count_if(requires_lc()) / F.count("*")).alias("lc_share"),
            (F.count_if("deficient") / F.count("*")).alias("deficient_share"),
        )
    )
    features = [F.col("deficient_share"), F.col("lc_share"), F.log("shipments")]
    feature_stats = buyers.agg(
        *[F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return buyers.withColumn("segment", F.lit(0))
    standardised = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
    ]
    buyer_features = buyers.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    model = _fit_best_kmeans(buyer_features, num_segments, num_runs)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(buyer_features).select(
        *buyers.columns, segment_ids[F.col("prediction")].alias("segment")
    )


def _fit_best_kmeans(
    buyer_features: DataFrame, num_segments: int, num_runs: int
) -> KMeansModel:
    """Return the fitted model with the most non-empty clusters, breaking ties by lowest training cost."""

    def count_non_empty_clusters(model: KMeansModel) -> int:
        return sum(size > 0 for size in model.summary.clusterSizes)

    def fit_best(init_steps: int) -> KMeansModel:
        params = {
            "k": num_segments,
            "initSteps": init_steps,
            "maxIter": MAX_SOLVER_ITERATIONS,
            "tol": _CONVERGENCE_TOLERANCE,
        }
        fit_tasks = {
            str(seed): partial(KMeans(seed=seed, **params).fit, buyer_features)
            for seed in range(num_runs)
        }
        models = run_concurrently(buyer_features.sparkSession, fit_tasks).values()
        return min(
            models,
            key=lambda model: (
                -count_non_empty_clusters(model),
                model.summary.trainingCost,
            ),
        )

    model = fit_best(init_steps=2)
    # A short initialisation can miss a cluster when distinct buyer profiles barely outnumber the segments.
    return (
        model
        if count_non_empty_clusters(model) == num_segments
        else fit_best(init_steps=3 * num_segments)
    )
