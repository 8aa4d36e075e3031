"""End-to-end full refresh, from CSV extracts to the dashboard bundle."""

from collections.abc import Mapping
from datetime import date
from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from quayside import policy
from quayside.plans import gold
from quayside.plans.silver import count_output_rows, write_silver
from quayside.scaling.concurrency import run_concurrently
from quayside.sources import schemas
from quayside.sources.csv_extracts import read_named_extract
from quayside.sources.documents import flatten_bundle
from quayside.sources.tables import Tables
from quayside.sources.workspace import materialize

FILE_NAMES = MappingProxyType({name: f"{name}.csv" for name in schemas.EXTRACTS})


def _load_extracts(spark: SparkSession, paths: Mapping[str, str]) -> Tables:
    """Parse each extract once and stage it as Parquet, before any published output is modified."""

    def load_extract(name: str) -> DataFrame:
        return materialize(read_named_extract(spark, paths[name], name))

    extract_dfs = run_concurrently(
        spark, {name: partial(load_extract, name) for name in paths}
    )
    return Tables(extract_dfs.__getitem__)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    as_of: date = policy.AS_OF_DATE,
    silver_format: str = "csv",
    file_names: Mapping[str, str] = FILE_NAMES,
) -> DataFrame:
    """Rebuild the silver tables, the reports and the dashboard bundle from seven CSV extracts.

    ``data_dir`` contains a file or directory ``<extract>.csv`` for each extract, unless ``file_names``
    overrides the name. Every output is fully overwritten, so an interrupted refresh can simply be
    rerun. The bundle is written last, after all the outputs it references. Returns each output's
    count of rows, detail records or reports, read back from storage.
    """
    if unknown_extracts := set(file_names) - set(FILE_NAMES):
        raise ValueError(f"No extract is called {', '.join(sorted(unknown_extracts))}")
    paths = {
        name: f"{data_dir}/{file}"
        for name, file in {**FILE_NAMES, **file_names}.items()
    }
    tables = _load_extracts(spark, paths)
    silver_dir = f"{out_dir}/silver"
    gold_dir = f"{out_dir}/gold"
    layer_outputs = run_concurrently(
        spark,
        {
            "silver": partial(write_silver, tables, silver_dir, as_of, silver_format),
            "gold": partial(gold.publish_reports, tables, gold_dir, as_of),
        },
    )
    reports = layer_outputs["gold"]
    bundle_df = gold.write_report_bundle(reports, gold_dir, as_of)

    detail_dfs = {
        name: report.records.get("detail", spark.range(0))
        for name, report in reports.items()
    }
    detail_dfs["trade_risk_score_detail"] = reports["trade_risk_score"].records[
        "score_detail"
    ]
    bundled_reports_df = flatten_bundle(bundle_df).select("report").distinct()
    return (
        count_output_rows("silver", layer_outputs["silver"])
        .union(count_output_rows("gold", detail_dfs))
        .union(count_output_rows("bundle", {"dashboard": bundled_reports_df}))
    )
