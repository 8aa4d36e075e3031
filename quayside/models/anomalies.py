"""Rank shipments by how anomalous they are within their peer groups.

This is a histogram-based outlier score (Goldstein and Dengel, 2012) with a histogram per peer group.
It needs only counts, so it has no training step and no pairwise distances.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import named_struct
from quayside.functions.numeric import log_bucket, percent, rounded
from quayside.functions.trade import missing_count
from quayside.operators.grain import deduplicate_shipments
from quayside.scaling.joins import lookup_join
from quayside.scaling.ranking import with_global_rank
from quayside.scaling.sizing import materialize_summary
from quayside.sources.workspace import materialize


@dataclass(frozen=True)
class _AnomalyFeature:
    """A feature to score, defined by its peer group columns and a binning expression."""

    peers: tuple[str, ...]
    bin: Column


def _anomaly_features() -> dict[str, _AnomalyFeature]:
    def bucket_deviation(actual: str, expected: Column) -> Column:
        steps_of_5_pct = F.rint(percent(F.col(actual) - expected, expected) / 5)
        return log_bucket(steps_of_5_pct, 2)

    tons = F.col("quantity_mt")
    lane_keys = ("discharge_port", "mode_of_transport")
    return {
        "price": _AnomalyFeature(("material_code",), log_bucket("price_usd_per_mt", 3)),
        "tons": _AnomalyFeature(("mode_of_transport",), log_bucket(tons, 1)),
        "invoice": _AnomalyFeature(
            (), bucket_deviation("invoice_amount_usd", tons * F.col("price_usd_per_mt"))
        ),
        "loaded_tons": _AnomalyFeature((), bucket_deviation("bl_quantity_mt", tons)),
        "route": _AnomalyFeature(
            ("discharge_port_country",), F.concat("load_port", *lane_keys)
        ),
        "freight": _AnomalyFeature(lane_keys, log_bucket("freight_cost_usd_per_mt", 3)),
        "port_cost": _AnomalyFeature(
            ("discharge_port",), log_bucket("port_cost_usd_per_mt", 3)
        ),
        "documents": _AnomalyFeature(("status",), F.col("missing_documents")),
    }


def rank_anomalies(
    trading: DataFrame, logistics: DataFrame, freight_cost: DataFrame
) -> DataFrame:
    """Return every shipment with its ``anomaly_rank``, anomaly score and per-feature contributions.

    A feature's surprise is the log ratio of the peer group's largest bin count to that of the shipment's
    bin. It is 0 for the most frequent bin and for nulls, and is never large in a small group. The score is
    the sum over features. If a shipment has multiple freight bills or logistics rows, the maximum values are used.
    """
    costs = freight_cost.groupBy("shipment_id").agg(
        *[
            F.max(name).alias(name)
            for name in ("freight_cost_usd_per_mt", "port_cost_usd_per_mt")
        ]
    )
    missing_documents = logistics.groupBy("shipment_id").agg(
        F.max(missing_count()).alias("missing_documents")
    )
    features = _anomaly_features()
    id_columns = ["shipment_id", "contract_ref", "counterparty_id", "material_code"]

    def build_bin_keys(name: str, feature: _AnomalyFeature) -> Column:
        peer_key = F.xxhash64(F.lit(name), *feature.peers)
        bin_key = F.when(feature.bin.isNotNull(), F.xxhash64(peer_key, feature.bin))
        return named_struct(peers=peer_key, cell=bin_key).alias(name)

    binned = materialize(
        deduplicate_shipments(trading)
        .join(costs, "shipment_id", "left")
        .join(missing_documents, "shipment_id", "left")
        .select(
            *id_columns,
            *[build_bin_keys(name, feature) for name, feature in features.items()],
        )
    )
    max_bin_count = F.max("count").over(Window.partitionBy("peers"))
    bin_scores = materialize_summary(
        binned.select(F.inline(F.array(*features)))
        .where(F.col("cell").isNotNull())
        .groupBy("peers", "cell")
        .count()
        .select(
            "cell", rounded(F.log(max_bin_count / F.col("count")), 4).alias("surprise")
        )
    )
    keyed = scored = binned.select(
        *id_columns, *[F.col(name)["cell"].alias(name) for name in features]
    )
    for name in features:
        scored = lookup_join(
            scored, bin_scores.toDF(name, f"{name}_surprise"), [name], keys_from=keyed
        )
    feature_scores = {
        name: F.coalesce(f"{name}_surprise", F.lit(0.0)) for name in features
    }
    top_feature = F.greatest(
        *[
            named_struct(part=score, name=F.lit(name))
            for name, score in feature_scores.items()
        ]
    )
    score_breakdown = scored.select(
        *id_columns,
        rounded(sum(feature_scores.values()), 4).alias("anomaly_score"),
        F.when(top_feature["part"] > 0, top_feature["name"]).alias("main_reason"),
        *[score.alias(f"{name}_surprise") for name, score in feature_scores.items()],
    )
    ranked = with_global_rank(
        score_breakdown, [F.desc("anomaly_score"), "shipment_id"], "anomaly_rank"
    )
    return ranked.select("anomaly_rank", *score_breakdown.columns)
