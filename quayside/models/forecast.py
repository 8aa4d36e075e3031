"""Forecast monthly tonnage per destination."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import named_struct
from quayside.functions.numeric import clamp, total

# Intercept, linear trend, and sine and cosine terms for annual seasonality.
_N_BASIS_TERMS = 4


def _month_range(first_month: str, n_months: int) -> list[str]:
    return [str(np.datetime64(first_month, "M") + offset) for offset in range(n_months)]


def _orthonormal_basis(history: int, horizon: int) -> np.ndarray:
    """Return the design matrix for all months, orthonormalized over the historical period.

    Least squares then reduces to one weighted sum of the volumes per term.
    """
    time = np.arange(history + horizon)
    phase = 2 * np.pi * time / 12
    design_matrix = np.column_stack(
        [np.ones(len(time)), time, np.sin(phase), np.cos(phase)]
    )
    return design_matrix @ np.linalg.inv(
        np.linalg.qr(design_matrix[:history], mode="r")
    )


def forecast_destination_volumes(
    trading: DataFrame,
    first_month: str = "2024-08",
    history: int = 21,
    horizon: int = 3,
) -> DataFrame:
    """Return actual, baseline (historical mean) and forecast tonnage per destination and forecast month.

    Each destination is fitted with a linear trend and annual seasonality. The fit is shrunk towards the
    pooled fit of all destinations, with stronger shrinkage for noisier histories.
    """
    if history <= _N_BASIS_TERMS:
        raise ValueError(
            f"A forecast needs more than {_N_BASIS_TERMS} months of history"
        )
    months = _month_range(first_month, history + horizon)
    basis = _orthonormal_basis(history, horizon)
    month_index = F.array_position(F.lit(months), F.col("shipment_month")) - 1
    tons = F.col("tons")
    historical_tons = F.when(month_index < history, tons)
    fits = (
        trading.where(F.col("discharge_port_country").isNotNull())
        .where(F.col("shipment_month").isin(months))
        .select(
            "shipment_id", "discharge_port_country", "shipment_month", "quantity_mt"
        )
        .distinct()
        .groupBy("discharge_port_country", "shipment_month")
        .agg(total("quantity_mt").alias("tons"))
        .groupBy("discharge_port_country")
        .agg(
            F.array(
                *[
                    total(historical_tons * F.lit(term.tolist())[month_index])
                    for term in basis.T
                ]
            ).alias("own"),
            F.sum(historical_tons * historical_tons).alias("squares"),
            (total(historical_tons) / history).alias("baseline_mt"),
            F.map_from_entries(F.collect_list(F.struct("shipment_month", tons))).alias(
                "traded"
            ),
        )
        .where(F.col("squares").isNotNull())
    )
    pooled_coefs = fits.agg(
        F.array(*[F.sum(F.col("own")[term]) for term in range(_N_BASIS_TERMS)])
    ).scalar()

    def forecast_month(month: str, terms: np.ndarray) -> Column:
        forecast = sum(
            F.col("shrunk")[term] * float(value) for term, value in enumerate(terms)
        )
        return named_struct(
            shipment_month=F.lit(month),
            actual_mt=F.coalesce(F.col("traded")[month], F.lit(0.0)),
            baseline_mt="baseline_mt",
            forecast_mt=F.greatest(F.nanvl(forecast, F.lit(0.0)), F.lit(0.0)),
        )

    forecasts = map(forecast_month, months[history:], basis[history:])
    return (
        fits.withColumn("overall", pooled_coefs)
        .withColumn(
            "shrunk",
            _apply_shrinkage(F.col("own"), F.col("overall"), F.col("squares"), history),
        )
        .select("discharge_port_country", F.inline(F.array(*forecasts)))
    )


def _apply_shrinkage(
    coefs: Column, pooled_coefs: Column, sum_squares: Column, history: int
) -> Column:
    """Shrink a destination's coefficients towards the scaled pooled fit by its noise-to-signal ratio."""
    volume_share = F.coalesce(F.try_divide(coefs[0], pooled_coefs[0]), F.lit(0.0))
    deviations = [
        coefs[term] - volume_share * pooled_coefs[term]
        for term in range(_N_BASIS_TERMS)
    ]
    signal = sum(deviation * deviation for deviation in deviations) / (
        _N_BASIS_TERMS - 1
    )
    noise = (
        sum_squares - sum(coefs[term] * coefs[term] for term in range(_N_BASIS_TERMS))
    ) / (history - _N_BASIS_TERMS)
    shrinkage = F.coalesce(clamp(F.try_divide(noise, signal), 0.0, 1.0), F.lit(1.0))
    return F.array(
        *[coefs[term] - shrinkage * deviations[term] for term in range(_N_BASIS_TERMS)]
    )
