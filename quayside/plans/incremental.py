"""Update stored tables incrementally. Rerunning a job with the same ``out_dir`` resumes from the stored state."""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial, reduce
from itertools import accumulate, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.columns import nested_literal
from quayside.functions.dates import utc_week
from quayside.functions.numeric import rounded
from quayside.operators import amendments, deliveries, headlines, rescoring, tariffs
from quayside.operators.versions import get_final_updates, build_weekly_versions
from quayside.plans import gold
from quayside.plans.joined import get_base_risk_scores
from quayside.scaling.concurrency import run_concurrently
from quayside.scaling.timeline import latest_updates
from quayside.sources import schemas
from quayside.sources.sinks import write_table
from quayside.sources.stores import INITIAL_BATCH, BatchTable, KeyedTable
from quayside.sources.tables import Tables, open_tables
from quayside.sources.workspace import cached, output_folder, materialize

# Extracts that have a CDC feed, mapped to (feed name, upsert key).
_FEEDS = {
    "trading": ("trading_updates", "shipment_id"),
    "logistics": ("logistics_updates", "shipment_id"),
    "risk_position": ("position_updates", "contract_ref"),
}

_WEEKLY_FIGURES = "batch_week date, report string, section string, label string, value double, received long"


def _get_cumulative_weekly_counts(*feeds: DataFrame) -> list[tuple[date, int]]:
    """Return (week, cumulative update count) for each UTC week that received updates, oldest first."""
    week = utc_week("received_at").alias("week")
    update_dfs = (
        feed.select(week, F.lit(feed_index), "update_id")
        for feed_index, feed in enumerate(feeds)
    )
    counts = sorted(
        reduce(DataFrame.union, update_dfs).distinct().groupBy("week").count().collect()
    )
    return list(
        zip((week for week, _ in counts), accumulate(count for _, count in counts))
    )


def _get_update_feed(tables: Tables, name: str) -> DataFrame:
    feed = tables[_FEEDS[name][0]]
    return (
        feed
        if "is_deleted" in feed.columns
        else feed.withColumn("is_deleted", F.lit(False))
    )


def _transform_cdc_tables(
    tables: Tables, transform: Callable[[str, DataFrame, DataFrame, str], DataFrame]
) -> Tables:
    """Return the tables with each CDC extract replaced by ``transform(name, snapshot, updates, key)``."""
    tasks = {
        name: partial(
            transform, name, tables[name], _get_update_feed(tables, name), key
        )
        for name, (_, key) in _FEEDS.items()
    }
    transformed = run_concurrently(tables.trading.sparkSession, tasks)
    return Tables(
        lambda name: transformed[name] if name in transformed else tables[name]
    )


def feed_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the three stored extracts and all reports from the CDC feeds, and store weekly metrics.

    Each week's metrics are stored with the cumulative update count. A late-arriving update invalidates
    the count for its week and all later weeks, so those weeks are recomputed.
    """
    tables = open_tables(spark, data_dir)
    state_dir = output_folder(spark, out_dir, "stored/fed")
    metrics_table = BatchTable(
        spark, f"{state_dir}/weekly_figures", StructType.fromDDL(_WEEKLY_FIGURES)
    )
    cumulative_counts = dict(
        _get_cumulative_weekly_counts(
            *[_get_update_feed(tables, name) for name in _FEEDS]
        )
    )
    count_lookup = {str(week): count for week, count in cumulative_counts.items()}
    expected_count = nested_literal(count_lookup, "map<string, long>")[
        F.col("batch_week").cast("string")
    ]

    def read_current_metrics() -> DataFrame:
        return (
            metrics_table.read()
            .where(F.col("received") == expected_count)
            .drop("received", "batch")
        )

    def build_versions(
        name: str, snapshot: DataFrame, updates: DataFrame, key: str
    ) -> DataFrame:
        return build_weekly_versions(
            name,
            amendments.snapshot_to_updates(snapshot),
            updates,
            key,
            first_week=pending_weeks[0],
        )

    def upsert_updates(
        name: str, snapshot: DataFrame, updates: DataFrame, key: str
    ) -> DataFrame:
        initial_df = amendments.snapshot_to_updates(snapshot)
        table = KeyedTable(spark, f"{state_dir}/{name}", initial_df.schema, [key])
        table.start_with(initial_df)
        latest_df = (
            get_final_updates(versions[name])
            if pending_weeks
            else latest_updates(updates, key)
        )
        pending_updates = amendments.drop_stale_updates(
            latest_df, table.versions(), key
        )
        table.upsert(table.last_batch() + 1, pending_updates)
        return materialize(
            table.read().where(~F.col("is_deleted")).select(snapshot.columns)
        )

    up_to_date_weeks = {
        week
        for (week,) in read_current_metrics().select("batch_week").distinct().collect()
    }
    if pending_weeks := sorted(cumulative_counts.keys() - up_to_date_weeks):
        versions = _transform_cdc_tables(tables, build_versions)
        metrics_table.write(
            len(metrics_table.batches()),
            headlines.weekly_figures(versions, pending_weeks).withColumn(
                "received", expected_count
            ),
        )
    if cumulative_counts:
        gold_dir = output_folder(spark, out_dir, "gold")
        week_end = max(cumulative_counts) + timedelta(days=6)
        gold.write_report_bundle(
            gold.publish_reports(
                _transform_cdc_tables(tables, upsert_updates), gold_dir, week_end
            ),
            gold_dir,
            week_end,
        )
    return read_current_metrics()


def trading_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge shipment inserts, updates and deletes into the stored trading table in weekly batches.

    An update is applied if it is newer than the shipment's stored version, regardless of its ``received_at``.
    """
    tables = open_tables(spark, data_dir)
    snapshot = amendments.snapshot_to_updates(tables.trading.distinct())
    path = output_folder(spark, out_dir, "stored/trading")
    table = KeyedTable(spark, path, snapshot.schema, ["shipment_id"])
    table.start_with(snapshot)

    pending_updates = amendments.drop_stale_updates(
        tables.trading_updates, table.versions()
    )
    weekly_updates = materialize(
        amendments.latest_updates_per_week(pending_updates), partition_by="week"
    )
    for (week,) in sorted(weekly_updates.select("week").distinct().collect()):
        updates = weekly_updates.where(F.col("week") == week)
        table.upsert(
            table.last_batch() + 1,
            amendments.drop_stale_updates(updates, table.versions()),
        )
    return (
        table.read()
        .where(~F.col("is_deleted"))
        .select(*schemas.TRADING.names, "update_id")
    )


def incremental_monthly_value(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restate the stored monthly totals with each week's amendments, keeping every week's totals.

    A week's totals are stored with the number of updates behind them. If a week gains an update later,
    that number no longer holds for it and all weeks after it, and those are restated.
    """
    tables = open_tables(spark, data_dir)
    path = output_folder(spark, out_dir, "stored/monthly_value")
    metadata_schema = StructType().add("batch_week", "date").add("received", "long")
    totals_table = BatchTable(
        spark, path, StructType([*amendments.MONTHLY_TOTALS_SCHEMA, *metadata_schema])
    )

    def write_batch(
        batch_id: int, monthly_totals: DataFrame, week: date | None, update_count: int
    ) -> None:
        # Add a null placeholder row so the batch metadata is stored even when there are no totals.
        batch_df = monthly_totals.unionByName(
            spark.range(1, numPartitions=1), allowMissingColumns=True
        )
        metadata_columns = {
            "batch_week": F.lit(week).cast("date"),
            "received": F.lit(update_count).cast("long"),
        }
        totals_table.write(batch_id, batch_df.withColumns(metadata_columns))

    if not totals_table.batches():
        write_batch(INITIAL_BATCH, amendments.opening_totals(tables.trading), None, 0)
    metadata_rows = (
        totals_table.read().groupBy(metadata_schema.names).agg(F.max("batch")).collect()
    )
    batch_id_lookup = {
        (week, update_count): batch_id for week, update_count, batch_id in metadata_rows
    }
    cumulative_counts = _get_cumulative_weekly_counts(tables.trading_updates)
    valid_batch_ids = [
        INITIAL_BATCH,
        *(
            batch_id_lookup[key]
            for key in takewhile(batch_id_lookup.__contains__, cumulative_counts)
        ),
    ]
    if pending_weeks := cumulative_counts[len(valid_batch_ids) - 1 :]:
        is_new = utc_week("received_at") >= pending_weeks[0][0]
        restatements = amendments.weekly_restatements(
            tables.trading, tables.trading_updates, is_new
        )
        restatements = materialize(restatements, partition_by="week")
        for week, update_count in pending_weeks:
            monthly_totals = amendments.restate_totals(
                totals_table.read(valid_batch_ids[-1:]),
                restatements.where(F.col("week") == week),
            )
            valid_batch_ids.append(totals_table.batches()[-1] + 1)
            write_batch(valid_batch_ids[-1], monthly_totals, week, update_count)

    return (
        totals_table.read(valid_batch_ids[1:])
        .where(F.col("shipments") > 0)
        .select(
            "batch_week",
            "shipment_month",
            "shipments",
            rounded("invoice_amount_usd").alias("invoice_amount_usd"),
        )
    )


def shipment_status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each shipment's status, quantity and invoice amount for auditing."""
    tables = open_tables(spark, data_dir)
    history = amendments.status_history(tables.trading, tables.trading_updates)
    return write_table(
        history, output_folder(spark, out_dir, "stored/shipment_history")
    )


def tariff_master_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert delivered standard rates into the tariff master and compare the result with the original extract."""
    tables = open_tables(spark, data_dir)
    state_dir = output_folder(spark, out_dir, "stored")
    master_table = KeyedTable(
        spark, f"{state_dir}/mfn_rates", schemas.MFN_RATES, tariffs.MFN_KEY
    )
    master_table.start_with(tables.mfn_rates)
    with cached(
        deliveries.validate_rate_revisions(tables.extract_lines)
    ) as validated_df:
        write_table(
            deliveries.get_rejected_lines(validated_df),
            f"{state_dir}/mfn_rates_quarantine",
        )
        revisions = tariffs.get_latest_revisions(
            deliveries.get_accepted_rows(validated_df, "mfn_rates")
        )
        master_table.upsert(
            master_table.last_batch() + 1, revisions.subtract(master_table.read())
        )
    return tariffs.compute_rate_changes(tables.mfn_rates, master_table.read())


def risk_band_migration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rescore the shipments whose documents changed and count the transitions between risk bands."""
    tables = open_tables(spark, data_dir)
    initial_df = rescoring.build_initial_scores(
        get_base_risk_scores(tables), tables.logistics
    )
    path = output_folder(spark, out_dir, "stored/risk_scores")
    scores_table = KeyedTable(spark, path, initial_df.schema, ["shipment_id"])
    scores_table.start_with(initial_df)
    scores_table.upsert(
        scores_table.last_batch() + 1,
        rescoring.rescore(scores_table.read(), tables.logistics_updates),
    )
    return rescoring.compute_band_migration(scores_table.read())
