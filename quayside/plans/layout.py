"""Bucket the input tables so that the frequent joins on ``shipment_id`` avoid a shuffle."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.silver import count_output_rows
from quayside.scaling.concurrency import run_concurrently
from quayside.sources import schemas
from quayside.sources.tables import read_table

_BUCKETED = ("trading", "logistics", "freight_cost")


def bucket_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    database: str = "quayside",
    buckets: int = 1024,
) -> DataFrame:
    """Copy all inputs into a database, bucketing the three shipment tables by ``shipment_id``.

    This shuffles those tables once. Downstream jobs given ``catalog:<database>`` as their data
    directory deduplicate and join them within each bucket. Existing tables are not overwritten.
    """
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})

    def save_table(name: str) -> DataFrame:
        df = read_table(spark, data_dir, name)
        writer = df.write
        if name in _BUCKETED:
            # Unlike a repartition, a rebalance lets several tasks write the bucket of a hot key.
            writer = df.hint("rebalance", buckets, "shipment_id").write.bucketBy(
                buckets, "shipment_id"
            )
        writer.saveAsTable(
            f"{database}.{name}", format="parquet", path=f"{out_dir}/{database}/{name}"
        )
        return spark.table(f"{database}.{name}")

    saved_tables = run_concurrently(
        spark, {name: partial(save_table, name) for name in schemas.TABLES}
    )
    return count_output_rows(database, saved_tables)
