"""Predict at booking time which shipments will be missing their certificate of origin (COO)."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numeric import exact_sum
from quayside.models.features import (
    FIRST_TEST_MONTH,
    CategoricalLinearModel,
    time_split,
)
from quayside.operators.grain import join_logistics_flags
from quayside.scaling.joins import lookup_join
from quayside.scaling.sizing import materialize_summary
from quayside.sources.workspace import materialize

# All features are known at booking time. The prior shrinks rare categories and buyers towards the mean.
_MODEL = CategoricalLinearModel(
    inputs=(
        "broker",
        "country_of_origin",
        "load_port",
        "discharge_port_country",
        "payment_terms_id",
    ),
    prior=4.0,
)


def predict_missing_coo(
    trading: DataFrame, logistics: DataFrame, first_test_month: str = FIRST_TEST_MONTH
) -> DataFrame:
    """Return each shipment's label, if known, and its predicted probability of a missing COO.

    The model is a logistic regression on broker, route and payment terms, plus a per-buyer effect, fitted
    on ``train`` rows only. Buyer cardinality grows with the data, so buyer effects stay in a DataFrame.
    """
    outcome = F.when(F.col("coo_missing"), True).when(F.col("coo_on_file"), False)
    output_columns = ["shipment_id", "split", "coo_missing"]
    examples = materialize(
        join_logistics_flags(trading, logistics)
        .withColumn("coo_missing", outcome)
        .withColumn("split", time_split("coo_missing", first_test_month, "unlabelled"))
        .select(*output_columns, "counterparty_id", *_MODEL.inputs)
    )
    label = F.col("coo_missing").cast("double").alias("label")
    training_groups = (
        examples.where(F.col("split") == "train").groupBy(*_MODEL.inputs, label).count()
    )
    scored = _MODEL.with_score(
        examples, training_groups, LogisticRegression(family="binomial")
    )
    with_buyer_effects = lookup_join(
        scored,
        materialize_summary(_estimate_buyer_effects(scored)),
        ["counterparty_id"],
        keys_from=examples,
    )
    return with_buyer_effects.select(
        *output_columns,
        _sigmoid(F.col("score") + F.zeroifnull("buyer_effect")).alias("probability")
    )


def _sigmoid(score: Column) -> Column:
    return 1 / (1 + F.exp(-score))


def _estimate_buyer_effects(scored: DataFrame) -> DataFrame:
    """Estimate each buyer's effect with one penalised Newton step on the base model's residuals."""
    probability = _sigmoid(F.col("score"))
    residual = F.col("coo_missing").cast("double") - probability
    hessian = probability * (1 - probability)
    return (
        scored.where(F.col("split") == "train")
        .groupBy("counterparty_id")
        .agg(
            (exact_sum(residual) / (exact_sum(hessian) + _MODEL.prior)).alias(
                "buyer_effect"
            )
        )
    )
