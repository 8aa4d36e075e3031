"""Deterministic stratified sampling for audits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.scaling.ranking import rows_at_ranks

# Number of leading hash bits used to distribute each stratum evenly across 4,096 buckets.
_BAND_BITS = 12


def audit_sample(
    trading: DataFrame,
    strata: Sequence[str] = ("profit_center", "discharge_port_country"),
    one_in: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly one shipment in ``one_in``, rounded up, from each stratum.

    Shipments are ranked by a hash of their ID and the seed, and the lowest hashes are selected. The
    same data therefore produces the same sample, regardless of row order or duplicates.
    """
    shipment_hash = F.xxhash64(F.lit(seed), "shipment_id")
    sample_size = F.ceil(F.col("group_size") / one_in)
    sample = rows_at_ranks(
        trading.select("shipment_id", *strata).distinct(),
        strata,
        order=[shipment_hash, "shipment_id"],
        band=F.shiftright(shipment_hash, 64 - _BAND_BITS),
        ranks=(F.lit(1), sample_size),
        weight=F.lit(1),
    )
    return sample.select(
        "shipment_id",
        *strata,
        F.col("group_size").alias("stratum_shipments"),
        sample_size.alias("stratum_sample"),
    )
