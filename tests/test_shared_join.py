"""Tests for the trading-to-logistics join shared by the risk report and the tariff records."""

from collections import Counter

from quayside.operators import tariffs
from quayside.plans import joined
from quayside.sources.tables import open_tables
from tests.support import write_tables


def test_scores_and_tariffs_share_join_and_duplicate_positions_fan_out_only_scores(
    either_session, tmp_path
):
    trading = [("S1", "twice"), ("S1", "twice"), ("S2", "once"), ("S3", "never")]
    logistics = [("S1", "Yes"), ("S1", "No"), ("S2", "No"), (None, "Yes")]
    data_dir = write_tables(
        tmp_path,
        trading=[
            {"shipment_id": shipment, "contract_ref": contract}
            for shipment, contract in trading
        ],
        logistics=[
            {"shipment_id": shipment, "certificate_of_origin_flag": flag}
            for shipment, flag in logistics
        ],
        risk_position=[
            {"contract_ref": ref, "limit_utilisation_pct": 99.0}
            for ref in ("twice", "twice", "once")
        ],
    )
    source_tables = open_tables(either_session, data_dir)
    shared_tables = joined.JoinedOnce(source_tables)
    scores = joined.materialise_risk_scores(shared_tables)
    duties = tariffs.build_fta_optimization_detail(
        joined.get_shipments_with_tariffs(shared_tables)
    )

    assert set(scores.inputFiles()) <= set(duties.inputFiles())
    assert not {
        *source_tables.trading.inputFiles(),
        *source_tables.logistics.inputFiles(),
    } & set(duties.inputFiles())
    assert Counter(row.shipment_id for row in scores.collect()) == {
        "S1": 8,
        "S2": 1,
        "S3": 1,
    }
    assert Counter(row.shipment_id for row in duties.collect()) == {
        "S1": 4,
        "S2": 1,
        "S3": 1,
    }
