"""Estimate freight rates for unbilled shipments."""

import math
import sys

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import month_number
from quayside.functions.numeric import clamp, exact_mean, log_bucket, rounded
from quayside.models.features import (
    FIRST_TEST_MONTH,
    CategoricalLinearModel,
    time_split,
)
from quayside.operators.grain import deduplicate_shipments
from quayside.sources.workspace import materialize

_MODEL = CategoricalLinearModel(
    inputs=(
        "load_port",
        "discharge_port",
        "discharge_port_country",
        "mode_of_transport",
        "size",
        "season",
    ),
    prior=0.2,
)


def predict_freight_rates(
    trading: DataFrame,
    freight_cost: DataFrame,
    first_test_month: str = FIRST_TEST_MONTH,
) -> DataFrame:
    """Return the highest billed rate and the predicted rate for each shipment.

    The model is a ridge regression of the log rate on route, cargo size and season, so effects are
    multiplicative and a few inflated bills have little influence. It is fitted on ``train`` rows only.
    """
    billed_rates = freight_cost.groupBy("shipment_id").agg(
        F.max("freight_cost_usd_per_mt").alias("actual_rate")
    )
    output_columns = ["shipment_id", "split", "actual_rate"]
    examples = materialize(
        deduplicate_shipments(trading)
        .join(billed_rates, "shipment_id", "left")
        .withColumn("split", time_split("actual_rate", first_test_month, "unbilled"))
        .withColumn("size", log_bucket(F.abs("quantity_mt"), 2))
        .withColumn("season", month_number("shipment_month") % 12)
        .select(*output_columns, *_MODEL.inputs)
    )
    log_rate = F.signum("actual_rate") * F.log1p(F.abs("actual_rate"))
    training_groups = (
        examples.where((F.col("split") == "train") & (F.abs(log_rate) < math.inf))
        .groupBy(*_MODEL.inputs)
        .agg(exact_mean(log_rate).alias("label"), F.count("*").alias("count"))
    )
    scored = _MODEL.with_score(
        examples, training_groups, LinearRegression(solver="l-bfgs")
    )
    predicted_rate = clamp(rounded(F.expm1("score"), 4), 0.0, sys.float_info.max)
    return scored.select(*output_columns, predicted_rate.alias("predicted_rate"))
