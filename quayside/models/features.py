"""Shared helpers for the shipment models: a time-based train/test split and categorical linear models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import nested_literal
from quayside.sources.workspace import materialize

# Shipments planned from this month on are held out from training.
FIRST_TEST_MONTH = "2026-04"

# Spark's estimators require an iteration limit. Set it high so the convergence tolerance decides when to stop.
MAX_SOLVER_ITERATIONS = 2**31 - 1

# Roughly one level in this many shares a coefficient with another because of a hash collision.
_HASH_BUCKETS_PER_LEVEL = 128


def time_split(label: str, first_test_month: str, unlabelled_split: str) -> Column:
    """Return ``unlabelled_split`` for null labels, ``train`` before the cutoff, else ``test`` (including null months)."""
    return (
        F.when(F.col(label).isNull(), unlabelled_split)
        .when(F.col("shipment_month") < first_test_month, "train")
        .otherwise("test")
    )


@dataclass(frozen=True)
class CategoricalLinearModel:
    """A linear model with a coefficient for each level (distinct value) of its categorical inputs.

    Feature hashing is sized to the number of levels, so no vocabulary is collected and no level is
    dropped. ``prior`` is the regularization strength, in shipments, that shrinks each coefficient towards zero.
    """

    inputs: Sequence[str]
    prior: float

    def with_score(
        self, df: DataFrame, train_df: DataFrame, estimator: Estimator
    ) -> DataFrame:
        """Fit on ``train_df`` and add ``score`` to ``df``: the intercept plus the coefficients of the row's levels.

        Each training row aggregates ``count`` shipments with identical features and holds their ``label``.
        If there is no training data, every score is 0.
        """
        # Sort to make the summation order deterministic.
        train_df = materialize(train_df.sortWithinPartitions(train_df.columns))
        n_samples, *cardinalities = train_df.agg(
            F.sum("count"), *map(F.approx_count_distinct, self.inputs)
        ).first()
        if not n_samples:
            return df.withColumn("score", F.lit(0.0))
        n_buckets = _HASH_BUCKETS_PER_LEVEL * (sum(cardinalities) + len(cardinalities))
        hasher = HashingTF(
            numFeatures=n_buckets, inputCol="levels", outputCol="features"
        )
        estimator.setParams(
            weightCol="count",
            standardization=False,
            regParam=self.prior / n_samples,
            maxIter=MAX_SOLVER_ITERATIONS,
        )
        model = estimator.fit(
            hasher.transform(train_df.withColumn("levels", F.array(*self._levels())))
        )
        # SQL's hash matches HashingTF for numeric values. A coefficient lookup keeps scoring in generated code.
        coefficients = nested_literal(
            model.coefficients.toArray().tolist(), "array<double>"
        )
        coefficient_lookup = (
            df.sparkSession.range(1, numPartitions=1).select(coefficients).scalar()
        )
        row_coefficients = (
            coefficient_lookup[F.pmod(F.hash(level), F.lit(n_buckets))]
            for level in self._levels()
        )
        return df.withColumn("score", sum(row_coefficients, F.lit(model.intercept)))

    def _levels(self) -> list[Column]:
        """Hash each input's name and value. Null is treated as a separate level."""
        return [F.xxhash64(F.lit(name), name) for name in self.inputs]
