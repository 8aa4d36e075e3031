"""Tests for readers, writers, table stores and the shared workspace folder."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators.summaries import Breakdown, summarise
from quayside.sources import files, schemas, workspace
from quayside.sources.csv_extracts import read_extract, read_flag_extract
from quayside.sources.documents import entries
from quayside.sources.sinks import FORMATS, write_document, write_table
from quayside.sources.stores import BatchTable, KeyedTable, SortedLog
from quayside.sources.tables import open_tables, read_table
from tests.support import (
    assert_same_rows,
    collect_by_key,
    append_data_file,
    collect_tuples,
)

KEY_VALUE_SCHEMA = StructType().add("key", "string").add("value", "integer")


def pairs(spark, values_by_key):
    return spark.createDataFrame(
        list(values_by_key.items()), KEY_VALUE_SCHEMA
    ).coalesce(1)


def test_read_extract_maps_columns_by_name_and_keeps_codes_as_strings(spark, tmp_path):
    path = tmp_path / "rates.csv"
    path.write_text(
        "hs_code,remarks,standard_duty_rate_pct,destination_country\n"
        '0771.10,x,0,"North, ""Bay"""\n'
        "N/A,x,nan, Back\\slash \n"
    )
    assert collect_tuples(read_extract(spark, str(path), schemas.MFN_RATES)) == [
        ('North, "Bay"', "0771.10", 0.0),
        (" Back\\slash ", None, None),
    ]


@pytest.mark.parametrize("country", ["Ö", "two\nlines"])
def test_read_extract_handles_spreadsheet_csv_with_bom_and_crlf(
    spark, tmp_path, country
):
    path = tmp_path / "rates.csv"
    path.write_bytes(
        f'destination_country,standard_duty_rate_pct,hs_code\r\n"{country}",1,07\r\n'.encode(
            "utf-8-sig"
        )
    )
    assert collect_tuples(read_extract(spark, str(path), schemas.MFN_RATES)) == [
        (country, "07", 1.0)
    ]


# These synthetic records are intentionally malformed.
@pytest.mark.parametrize("line", ["A,07", "A,07,7.5%"])
def test_malformed_extract_raises_even_without_ansi_mode(spark, tmp_path, line):
    session = spark.newSession()
    path = tmp_path / "rates.csv"
    session.conf.set("spark.sql.ansi.enabled", "false")
    path.write_text(f"destination_country,hs_code,standard_duty_rate_pct\n{line}\n")
    with pytest.raises(
        Exception, match="MALFORMED_RECORD|Not a number in standard_duty_rate_pct"
    ):
        read_extract(session, str(path), schemas.MFN_RATES).collect()


def test_read_flag_extract_preserves_na_markers_and_empty_strings(spark, tmp_path):
    path = tmp_path / "flags.csv"
    path.write_text("flag,score\nN/A,\n,1.5\n")
    schema = StructType().add("flag", "string").add("score", "double")
    assert collect_tuples(read_flag_extract(spark, str(path), schema)) == [
        ("N/A", None),
        ("", 1.5),
    ]


def test_read_extract_raises_on_missing_schema_column(spark, tmp_path):
    path = tmp_path / "rates.csv"
    path.write_text("hs_code,destination_country\n1,2\n")
    with pytest.raises(ValueError, match="standard_duty_rate_pct"):
        read_extract(spark, str(path), schemas.MFN_RATES)


@pytest.mark.parametrize("file_format", FORMATS)
def test_write_table_round_trips_edge_case_rows(
    spark, awkward_dir, tmp_path, file_format
):
    trading = read_table(spark, awkward_dir, "trading")
    for _ in range(2):
        written_df = write_table(trading, str(tmp_path / "out"), file_format)
    assert_same_rows(written_df.toArrow(), trading.toArrow())


def test_write_document_produces_single_ordered_json_file(spark, tmp_path):
    df = pairs(spark, {"b": 1, 'é "q" ': None, "a": 1, "c": 5})
    labelled_df = df.withColumns(
        {"label": F.col("key"), "top": F.col("key"), "none": F.lit(None)}
    )
    metrics = {"value": F.max("value")}
    document = summarise(
        labelled_df,
        {"unknown": F.try_divide(F.count("*"), F.lit(0))},
        by_value=Breakdown("key", metrics, ranked=True),
        by_label=Breakdown("label", metrics),
        best=Breakdown("top", metrics, ranked=True, k=2),
        nothing=Breakdown("none", metrics),
    )
    written_df = write_document(document, str(tmp_path / "report.json"))
    report = json.loads((tmp_path / "report.json").read_text())
    assert (report["unknown"], report["nothing"]) == (None, [])
    assert [item["key"] for item in report["by_value"]] == ["c", "a", "b", 'é "q" ']
    assert [item["label"] for item in report["by_label"]] == ["a", "b", "c", 'é "q" ']
    assert report["best"] == [{"top": "c", "value": 5}, {"top": "a", "value": 1}]
    assert collect_tuples(entries(written_df))[:2] == [
        ("kpi", "unknown", None, None),
        ("by_value", "c", 5.0, 1),
    ]


def test_open_tables_ignores_files_added_after_first_read(spark, tmp_path):
    append_data_file(tmp_path, "trading", [{"shipment_id": "1"}])
    tables = open_tables(spark, str(tmp_path))
    assert tables.trading.count() == 1
    append_data_file(tmp_path, "trading", [{"shipment_id": "2"}])
    assert tables.trading.count() == 1


def test_uncommitted_batch_is_ignored_and_can_be_overwritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.write(0, pairs(spark, {"a": 1}))
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    pairs(spark, {"b": 2}).write.options(**no_success_marker).parquet(
        str(tmp_path / "batch=1")
    )
    assert collect_tuples(table.read()) == [("a", 1, 0)]
    table.write(1, pairs(spark, {"b": 3}))
    assert sorted(collect_tuples(table.read())) == [("a", 1, 0), ("b", 3, 1)]


def test_keyed_table_preserves_upserts_and_deletes_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=2)
    table.start_with(pairs(spark, {"a": 0, "b": 0, None: 0}))
    table.upsert(0, pairs(spark, {"a": 1, None: 1}))
    table.upsert(1, pairs(spark, {"c": 2}), instead_of=pairs(spark, {"b": 0, "c": 0}))
    table.start_with(pairs(spark, {"ignored": 0}))
    for _ in range(2):
        table.upsert(2, pairs(spark, {"a": 3}))
    assert (tmp_path / "snapshots" / "batch=1").exists()
    assert collect_by_key(table.read(), "key", "value") == {"a": 3, "c": 2, None: 1}
    assert collect_by_key(table.read(before=1), "key", "value") == {
        "a": 1,
        "b": 0,
        None: 1,
    }


def test_sorted_log_compacts_runs_without_data_loss(spark, tmp_path):
    log = SortedLog(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], fan_in=2)
    for batch_id in (0, 1, 2, 3, 3, 4):
        log.append(batch_id, pairs(spark, {str(batch_id): batch_id}))
    reopened = SortedLog(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], fan_in=2)
    assert sorted(collect_tuples(reopened.read(), "value")) == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert {Path(path).parent.name for path in reopened.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }


def test_materialize_writes_to_session_shared_folder(spark):
    (path,) = workspace.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(workspace.shared_folder(spark).removeprefix("file:")).as_posix() in path


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_folder_cleanup_preserves_preexisting_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.make_temporary_folder(spark, str(tmp_path))
    files.remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_short_lived_scratch_removes_only_folders_created_in_scope(spark):
    existing_folder = workspace.create_scratch_folder(spark)
    with workspace.short_lived_scratch(spark):
        scoped_folder = workspace.create_scratch_folder(spark)
        assert files.glob_paths(spark, scoped_folder)
    assert files.glob_paths(spark, existing_folder) and not files.glob_paths(
        spark, scoped_folder
    )
