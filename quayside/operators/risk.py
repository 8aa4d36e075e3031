"""Trade risk scoring: one point for each of seven factors, banded Green, Amber or Red.

A factor scores only when its source row exists. A missing logistics, product master or position row
adds no points, so missing data lowers the score; the exception worklist reports those gaps.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside import policy
from quayside.functions import trade
from quayside.functions.columns import (
    ColumnOrName,
    any_of,
    as_column,
    is_true,
    count_true,
    named_struct,
)
from quayside.functions.numeric import percent, count_rows, total
from quayside.functions.text import non_empty
from quayside.operators.summaries import (
    Breakdown,
    Metrics,
    combine_summaries,
    aggregate_metrics,
    summarise,
)
from quayside.scaling.joins import (
    lookup_join,
    pairing_join,
    bloom_filter_join,
    weighted_join,
    with_weight,
)
from quayside.scaling.sizing import materialize_summary

TOP_K = 8


def _base_risk_factors(limit_pct: float) -> dict[str, Column]:
    """Return the risk factors that do not depend on documents."""
    return {
        "hs_code": is_true(~F.col("has_hs_code")),
        "lc": F.col("lacks_lc"),
        "limit": trade.near_limit(limit_pct),
    }


def _risk_factors(limit_pct: float) -> dict[str, Column]:
    document_factors = {
        document: trade.is_missing(document) for document in policy.SCORED_DOCUMENTS
    }
    return document_factors | _base_risk_factors(limit_pct)


def _with_lc_and_hs_flags(trading: DataFrame, product_master: DataFrame) -> DataFrame:
    """Add ``lacks_lc`` and ``has_hs_code`` early, to avoid shuffling their source string columns.

    The HS code is looked up by product name, using the product's lowest ``material_code``.
    """
    hs_status = product_master.groupBy("product").agg(
        F.min_by(non_empty("commodity_code_hs"), "material_code").alias("has_hs_code")
    )
    return lookup_join(trading, hs_status, ["product"]).withColumn(
        "lacks_lc", trade.lacks_required_lc()
    )


def score_to_band(
    score: ColumnOrName,
    green_max: int = policy.GREEN_MAX_SCORE,
    amber_max: int = policy.AMBER_MAX_SCORE,
) -> Column:
    """Map a risk score to its Green, Amber or Red band."""
    green, amber, red = policy.RISK_BANDS
    score = as_column(score)
    return (
        F.when(score <= green_max, green).when(score <= amber_max, amber).otherwise(red)
    )


def _is_red() -> Column:
    return F.col("rag") == "Red"


def _filter_red_rows(banded_scores: DataFrame) -> DataFrame:
    return with_weight(banded_scores).where(_is_red())


def risk_score(
    trading: DataFrame,
    logistics: DataFrame,
    product_master: DataFrame,
    risk_position: DataFrame,
    limit_pct: float = policy.NEAR_LIMIT_PCT,
    *,
    weighted: bool = False,
    mark_repeats: bool = False,
) -> DataFrame:
    """Add flags, HS status, utilisation and ``risk_score`` to trading rows. Duplicate join keys fan out.

    Set ``weighted`` when only aggregates are needed: only the scored flags are kept, and duplicates
    collapse into one row with a ``weight``. Otherwise ``mark_repeats`` adds ``repeated_position``, which is
    true on the extra rows produced when a contract has more than one position.
    """
    if weighted:
        flags = logistics.select(
            "shipment_id", *[f"{document}_flag" for document in policy.SCORED_DOCUMENTS]
        )
        base_scores = compute_weighted_base_points(
            trading, product_master, risk_position, limit_pct
        )
        score_inputs = weighted_join(
            base_scores, flags, "shipment_id", keys_from=(trading, logistics)
        )
    else:
        flags = logistics.select("shipment_id", *policy.DOCUMENT_FLAGS)
        utilisation = risk_position.select("contract_ref", "limit_utilisation_pct")
        if mark_repeats:
            contract_window = Window.partitionBy("contract_ref").orderBy(
                "limit_utilisation_pct"
            )
            utilisation = utilisation.withColumn(
                "repeated_position", F.row_number().over(contract_window) > 1
            )
        join_on_contract = partial(
            pairing_join, key="contract_ref", keys_from=(trading, risk_position)
        )
        base_inputs = bloom_filter_join(
            _with_lc_and_hs_flags(trading, product_master),
            utilisation,
            ["contract_ref"],
            join_on_contract,
        )
        score_inputs = pairing_join(
            base_inputs, flags, "shipment_id", keys_from=(trading, logistics)
        )
    return score_inputs.withColumn(
        "risk_score", count_true(_risk_factors(limit_pct).values())
    )


def compute_weighted_base_points(
    trading: DataFrame,
    product_master: DataFrame,
    risk_position: DataFrame,
    limit_pct: float = policy.NEAR_LIMIT_PCT,
    versions: Sequence[str] = (),
) -> DataFrame:
    """Add the base points as ``standing_points`` and the contract's position row count as ``weight``.

    Only near-limit or duplicate positions affect either column, so other unversioned positions are not joined.
    If the ``versions`` columns identify multiple versions of a position, a trading row is joined to each.
    """
    positions = risk_position.groupBy("contract_ref", *versions).agg(
        F.max("limit_utilisation_pct").alias("limit_utilisation_pct"),
        F.count("*").alias("weight"),
    )
    needs_join = any_of(
        [trade.near_limit(limit_pct), F.col("weight") > 1, *map(F.isnotnull, versions)]
    )
    position_lookup = materialize_summary(positions.where(needs_join))
    base_inputs = lookup_join(
        _with_lc_and_hs_flags(trading, product_master),
        position_lookup,
        ["contract_ref"],
        keys_from=trading,
    )
    base_points = count_true(_base_risk_factors(limit_pct).values())
    return base_inputs.withColumns(
        {"weight": F.coalesce("weight", F.lit(1)), "standing_points": base_points}
    )


def with_risk_band(
    scores: DataFrame,
    green_max: int = policy.GREEN_MAX_SCORE,
    amber_max: int = policy.AMBER_MAX_SCORE,
) -> DataFrame:
    """Add the risk band as ``rag``."""
    return scores.withColumn("rag", score_to_band("risk_score", green_max, amber_max))


def select_risk_score_detail(banded_scores: DataFrame) -> DataFrame:
    """Select each risk score with all of its inputs."""
    return banded_scores.select(
        "shipment_id",
        "contract_ref",
        "counterparty_name",
        "product",
        "discharge_port",
        "lc_number",
        "payment_terms_id",
        *policy.DOCUMENT_FLAGS,
        "has_hs_code",
        "limit_utilisation_pct",
        "risk_score",
        "rag",
    )


def select_risk_detail(banded_scores: DataFrame) -> DataFrame:
    """Select each risk score with the columns that identify its shipment."""
    return banded_scores.select(
        "shipment_id",
        "contract_ref",
        "counterparty_name",
        "product",
        "discharge_port",
        "risk_score",
        "rag",
    )


def _band_counts() -> Column:
    bands = [
        named_struct(rag=F.lit(band), count=count_rows(F.col("rag") == band))
        for band in policy.RISK_BANDS
    ]
    return F.array(*bands).alias("rag_distribution")


def _red_count() -> Column:
    return count_rows(_is_red()).alias("high_risk_shipment_count")


def limit_metrics(limit_pct: float = policy.NEAR_LIMIT_PCT) -> Metrics:
    """Return the metric that counts position rows near their limit."""
    return {"near_limit_contracts": F.count_if(trade.near_limit(limit_pct))}


def _count_near_limit_positions(
    risk_position: DataFrame, limit_pct: float
) -> DataFrame:
    return aggregate_metrics(risk_position, limit_metrics(limit_pct))


def _shipment_count_breakdown(group_col: str, k: int | None = None) -> Breakdown:
    return Breakdown(group_col, {"count": count_rows()}, ranked=True, k=k)


def build_risk_summary(
    banded_scores: DataFrame,
    risk_position: DataFrame,
    limit_pct: float = policy.NEAR_LIMIT_PCT,
    k: int = TOP_K,
) -> DataFrame:
    """Build one nested row of band counts and Red shipment counts by counterparty, product and port."""
    red_breakdowns = summarise(
        _filter_red_rows(banded_scores),
        high_risk_counterparties=_shipment_count_breakdown("counterparty_name", k),
        high_risk_products=_shipment_count_breakdown("product"),
        high_risk_ports=_shipment_count_breakdown("discharge_port", k),
    )
    band_counts = with_weight(banded_scores).agg(_band_counts(), _red_count())
    return combine_summaries(
        band_counts,
        red_breakdowns,
        _count_near_limit_positions(risk_position, limit_pct),
    )


def rag_distribution(banded_scores: DataFrame) -> DataFrame:
    """Count rows per risk band, always returning all three bands."""
    return (
        with_weight(banded_scores)
        .agg(_band_counts())
        .select(F.inline("rag_distribution"))
    )


def compute_risk_kpis(
    banded_scores: DataFrame,
    risk_position: DataFrame,
    limit_pct: float = policy.NEAR_LIMIT_PCT,
) -> DataFrame:
    """Return one row with the Red shipment count, its unrounded percentage and the near-limit position count."""
    red_kpis = with_weight(banded_scores).agg(
        _red_count(), percent(count_rows(_is_red()), count_rows()).alias("red_pct")
    )
    return red_kpis.withColumn(
        "near_limit_contracts",
        _count_near_limit_positions(risk_position, limit_pct).scalar(),
    )


def high_risk_counterparties(banded_scores: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` counterparty names by Red shipment count."""
    return _shipment_count_breakdown("counterparty_name", k).of(
        _filter_red_rows(banded_scores)
    )


def high_risk_products(banded_scores: DataFrame) -> DataFrame:
    """Return all products with Red shipments, in descending order of count."""
    return _shipment_count_breakdown("product").of(_filter_red_rows(banded_scores))


def high_risk_ports(banded_scores: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` discharge ports by Red shipment count."""
    return _shipment_count_breakdown("discharge_port", k).of(
        _filter_red_rows(banded_scores)
    )


def compute_risk_factor_breakdown(
    banded_scores: DataFrame, limit_pct: float = policy.NEAR_LIMIT_PCT
) -> DataFrame:
    """Count each factor's affected rows, Red rows, and rows that would leave Red if it alone were fixed."""
    is_min_red_score = F.col("risk_score") == policy.AMBER_MAX_SCORE + 1
    weighted_value = F.col("invoice_amount_usd") * F.col("weight")
    factor_metrics = [
        named_struct(
            factor=F.lit(name),
            shipments=count_rows(condition),
            red_shipments=count_rows(condition & _is_red()),
            cleared_if_fixed=count_rows(condition & is_min_red_score),
            red_value_usd=total(F.when(condition & _is_red(), weighted_value)),
        )
        for name, condition in _risk_factors(limit_pct).items()
    ]
    return (
        with_weight(banded_scores)
        .agg(F.array(*factor_metrics).alias("factors"))
        .select(F.inline("factors"))
    )


def with_high_utilisation(
    trading: DataFrame,
    risk_position: DataFrame,
    limit_pct: float = policy.NEAR_LIMIT_PCT,
) -> DataFrame:
    """Add the contract's utilisation if it is at least ``limit_pct``, else null. Preserves the row count."""
    near_limit_positions = risk_position.where(trade.near_limit(limit_pct)).select(
        "contract_ref", "limit_utilisation_pct"
    )
    return lookup_join(trading, near_limit_positions, ["contract_ref"], has_copies=True)


def with_base_points(
    trading: DataFrame,
    product_master: DataFrame,
    risk_position: DataFrame,
    limit_pct: float = policy.NEAR_LIMIT_PCT,
) -> DataFrame:
    """Add ``standing_points``, the document-independent part of the score. Preserves the row count."""
    base_inputs = with_high_utilisation(
        _with_lc_and_hs_flags(trading, product_master), risk_position, limit_pct
    )
    base_points = count_true(_base_risk_factors(limit_pct).values())
    return base_inputs.select(*trading.columns, base_points.alias("standing_points"))
