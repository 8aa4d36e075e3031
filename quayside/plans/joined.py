"""Input table joins shared by several jobs.

Jobs that only need aggregates request ``weighted`` rows, which count duplicate join keys to avoid join fan-out.
"""

from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import is_true
from quayside.operators import duty, fta, risk, tariffs
from quayside.sources.tables import Tables
from quayside.sources.workspace import materialize

# Trading columns that the tariff lookup needs in addition to the risk score inputs.
_TARIFF_INPUT_COLUMNS = (
    "material_code",
    "country_of_origin",
    "discharge_port_country",
    "invoice_amount_usd",
)


class JoinedOnce(Tables):
    """A ``Tables`` wrapper that shares one trading-to-logistics join between risk scoring and tariff lookups."""

    def __init__(self, tables: Tables) -> None:
        super().__init__(tables.__getitem__)
        self._shipments: DataFrame | None = None
        self._staging = Lock()

    def shipments(self) -> DataFrame:
        """Return risk scores with the scoring and tariff input columns, materialized on the first call."""
        with self._staging:
            if self._shipments is None:
                inputs = (
                    self.trading,
                    self.logistics,
                    self.product_master,
                    self.risk_position,
                )
                banded_df = risk.with_risk_band(
                    risk.risk_score(*inputs, mark_repeats=True)
                )
                columns = [
                    *risk.select_risk_score_detail(banded_df).columns,
                    *_TARIFF_INPUT_COLUMNS,
                    "repeated_position",
                ]
                self._shipments = materialize(banded_df.select(columns))
            return self._shipments


def get_landed_costs(tables: Tables, *, weighted: bool = False) -> DataFrame:
    """Join freight cost rows to trading rows and compute the landed cost."""
    return duty.compute_landed_cost(
        tables.freight_cost, tables.trading, weighted=weighted
    )


def get_quoted_preferences(
    tables: Tables, all_eligible: bool = False, *, weighted: bool = False
) -> DataFrame:
    """Return billed shipments with the potential savings from their quoted preferential rates."""
    return fta.compute_fta_potential(
        tables.freight_cost,
        tables.trading,
        tables.logistics,
        all_eligible,
        weighted=weighted,
    )


def get_shipments_with_rates(tables: Tables) -> DataFrame:
    """Return trading rows with their HS code and scheduled tariff rates."""
    return tariffs.with_scheduled_rates(
        tables.trading, tables.product_master, tables.mfn_rates, tables.fta_rates
    )


def get_shipments_with_tariffs(tables: Tables, *, weighted: bool = False) -> DataFrame:
    """Return trading rows with their scheduled tariff rates and certificate of origin status."""
    if isinstance(tables, JoinedOnce):
        shipment_df = tables.shipments().where(~is_true(F.col("repeated_position")))
        return tariffs.with_tariffs(
            shipment_df, tables.product_master, tables.mfn_rates, tables.fta_rates
        )
    return tariffs.lookup_tariffs(
        tables.trading,
        tables.product_master,
        tables.logistics,
        tables.mfn_rates,
        tables.fta_rates,
        weighted=weighted,
    )


def get_shipments_with_risk_bands(
    tables: Tables, *, weighted: bool = False
) -> DataFrame:
    """Return trading rows with their risk score and band."""
    scored_df = risk.risk_score(
        tables.trading,
        tables.logistics,
        tables.product_master,
        tables.risk_position,
        weighted=weighted,
    )
    return risk.with_risk_band(scored_df)


def materialise_risk_scores(tables: Tables) -> DataFrame:
    """Materialize all risk scores and their inputs for reuse across outputs."""
    if isinstance(tables, JoinedOnce):
        return risk.select_risk_score_detail(tables.shipments())
    return materialize(
        risk.select_risk_score_detail(get_shipments_with_risk_bands(tables))
    )


def get_base_risk_scores(tables: Tables) -> DataFrame:
    """Return trading rows with the base risk points, which do not depend on document status."""
    return risk.with_base_points(
        tables.trading, tables.product_master, tables.risk_position
    )
