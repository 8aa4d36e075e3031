"""A streaming table of breach periods, during which a contract is near or over its risk limit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import policy
from quayside.operators import positions
from quayside.scaling.joins import distinct_by_key, lookup_join
from quayside.scaling.timeline import update_sort_key
from quayside.sources.stores import KeyedTable, SortedLog, data_skipping_filter
from quayside.sources.workspace import output_folder, materialize
from quayside.streaming.runner import AVAILABLE_NOW, Pace, read_feed, run_batches


def stream_limit_breaches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    limit_pct: float = policy.NEAR_LIMIT_PCT,
) -> DataFrame:
    """Maintain one row for each period in which a contract is near or over its limit.

    A late valuation can split a breach period of any age, so valuations are stored in a narrow table rather
    than in streaming state. Each batch reads and recomputes only the periods its valuations can affect.
    """
    folder = output_folder(spark, out_dir, "live/limit_breaches")
    feed = (
        read_feed(spark, data_dir, "position_updates", pace)
        .select("contract_ref", "changed_at", "update_id", "limit_utilisation_pct")
        .where(F.col("limit_utilisation_pct").isNotNull())
    )
    valuation_log = SortedLog(
        spark,
        f"{folder}/valuations",
        feed.schema,
        ["contract_ref", "changed_at", "update_id"],
    )
    breaches = KeyedTable(
        spark,
        f"{folder}/table",
        positions.BREACH_PERIOD_SCHEMA,
        ["contract_ref", "first_update_id"],
    )

    def process_batch(batch_id: int, updates: DataFrame) -> None:
        history = valuations = materialize(updates.distinct())
        valuation_log.append(batch_id, valuations)
        stale_breaches = None
        if batch_id:
            contract_filter = data_skipping_filter(valuations, "contract_ref")
            prior_breaches = breaches.read(before=batch_id).where(contract_filter)
            recompute_points = materialize(
                positions.find_recompute_points(valuations, prior_breaches)
            )
            start_micros = F.lit(
                recompute_points.agg(
                    F.unix_micros(F.min("revise_from.changed_at"))
                ).first()[0]
            ).cast("long")
            time_filter = F.col("changed_at") >= F.timestamp_micros(start_micros)
            history = valuation_log.read(before=batch_id + 1).where(
                contract_filter & time_filter
            )

            def filter_affected_rows(df: DataFrame, sort_key: Column) -> DataFrame:
                matched = lookup_join(
                    df, recompute_points, ["contract_ref"], "inner", keys_from=history
                )
                return matched.where(sort_key >= F.col("revise_from"))

            valuations = filter_affected_rows(history, update_sort_key())
            stale_breaches = filter_affected_rows(
                prior_breaches, positions.breach_period_start()
            )
        deduped = distinct_by_key(
            valuations.select(feed.columns), "contract_ref", keys_from=history
        )
        breaches.upsert(
            batch_id,
            positions.find_breach_periods(deduped, limit_pct, keys_from=history),
            stale_breaches,
        )

    run_batches(feed, process_batch, folder, pace)
    return breaches.read()
