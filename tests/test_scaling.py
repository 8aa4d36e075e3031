"""Tests that the skew-resistant operations match their plain, single-task equivalents."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from quayside.plans import sections
from quayside.scaling import sizing
from quayside.scaling.components import connected_components
from quayside.scaling.concurrency import run_concurrently
from quayside.scaling.joins import lookup_join, pairing_join, weighted_join
from quayside.scaling.ranking import median_by, with_global_rank
from quayside.scaling.timeline import SlicedTimeline, Timeline, with_slice_ids
from tests.support import at, collect_by_key, collect_tuples, write_tables


def make_keyed_df(spark, id_column, keys):
    df = spark.createDataFrame(list(enumerate(keys)), f"{id_column} long, key string")
    return df.repartition(6, id_column).select("key", id_column)


def test_hot_key_detection_skips_small_tables(spark, crowded, tmp_path):
    path = str(tmp_path / "keys")
    make_keyed_df(spark, "n", ["hot"] * 9 + [None] * 3 + ["cold"] * 2).write.parquet(
        path
    )
    assert sizing.find_hot_keys(crowded.read.parquet(path), "key") == ["hot", None]
    assert sizing.find_hot_keys(spark.read.parquet(path), "key") == []


def test_detects_hundreds_of_hot_keys(crowded):
    session = crowded.newSession()
    session.conf.set(sizing.SMALL_TABLE_BYTES, 0)
    session.conf.set(sizing.HOT_KEY_ROWS, 3)
    session.conf.set("spark.sql.shuffle.partitions", 20)
    assert sorted(
        sizing.find_hot_keys(
            session.range(900).select((F.col("id") % 300).alias("key")), "key"
        )
    ) == [*range(300)]


def test_small_file_with_high_row_count_is_not_broadcast(spark, tmp_path):
    spark.range(1_000_000).select(F.lit("same")).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    assert sizing.input_file_bytes(df) < 100_000 and not sizing.will_be_broadcast(df)


def test_input_file_bytes_ignores_filters_and_projections(spark, tmp_path):
    spark.range(1000).withColumn("other", F.col("id")).write.parquet(
        str(tmp_path / "rows")
    )
    bytes_on_disk = sum(
        part.stat().st_size for part in (tmp_path / "rows").glob("part-*")
    )
    df = spark.read.parquet(str(tmp_path / "rows"))
    assert sizing.input_file_bytes(df.where("id = 1").select("id")) == bytes_on_disk


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_and_weighted_joins_match_plain_join(crowded, how):
    left = make_keyed_df(
        crowded,
        "a",
        ["left"] * 9 + ["both"] * 5 + ["right", "alone"] * 2 + [None, "lost"] * 4,
    )
    right = make_keyed_df(
        crowded, "b", ["right"] * 9 + ["both"] * 5 + ["left"] * 2 + [None, "orphan"] * 4
    )
    right = right.withColumn("b", F.col("b") % 3)
    expected_counts = Counter(collect_tuples(left.join(right, "key", how)))
    assert (
        Counter(collect_tuples(pairing_join(left, right, "key", how)))
        == expected_counts
    )
    weighted_rows = collect_tuples(
        weighted_join(left, right, "key", how), "key", "a", "b", "weight"
    )
    assert {row[:3]: row[3] for row in weighted_rows} == expected_counts


def test_aggregates_avoid_join_explosion_on_duplicate_rows(spark, tmp_path):
    copies = 10_000
    keys = {"shipment_id": "S", "contract_ref": "C"}
    data_dir = write_tables(
        tmp_path,
        trading=[keys] * copies,
        logistics=[keys | {"certificate_of_origin_flag": "N"}] * copies,
        freight_cost=[keys] * copies,
        risk_position=[{"contract_ref": "C", "limit_utilisation_pct": 90.0}] * copies,
    )
    assert (
        collect_by_key(sections.rag_distribution(spark, data_dir), "rag", "count")[
            "Amber"
        ]
        == copies**3
    )
    assert sections.fta_kpis(spark, data_dir).first().shipments_missing_coo == copies**3
    assert (
        sections.fta_optimization_kpis(spark, data_dir).first().shipments_unknown_hs
        == copies**2
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(crowded, how):
    facts = make_keyed_df(
        crowded, "a", ["hot", "unknown", None] * 7 + ["cold", "other"]
    )
    lookup = make_keyed_df(crowded, "b", ["hot", "cold", "unused", None])
    salted = lookup_join(facts, lookup, ["key"], how)
    assert Counter(collect_tuples(salted)) == Counter(
        collect_tuples(facts.join(lookup, "key", how))
    )


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_hot_key_is_spread_across_partitions(crowded, hot_side):
    skewed_df = crowded.range(1200, numPartitions=12).select(
        F.concat(F.lit("k"), F.col("id") < 0).alias("key")
    )
    single_row_df = make_keyed_df(crowded, "n", ["kfalse"])
    joined = pairing_join(
        *(
            (skewed_df, single_row_df)
            if hot_side == "left"
            else (single_row_df, skewed_df)
        ),
        "key",
    )
    rows_per_partition = Counter(collect_tuples(joined.select(F.spark_partition_id())))
    assert sum(rows_per_partition.values()) == 1200
    assert max(rows_per_partition.values()) <= 800


def test_median_is_exact(either_session):
    rng = random.Random(2)
    groups = {
        "spread": [rng.uniform(-50, 50) for _ in range(400)],
        "close": [100 + rng.random() / 1000 for _ in range(201)],
        "ties": [1.0] * 50 + [2.0] * 50,
        "far apart": [1e-9, 1e9],
        None: [3.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    counts = (
        either_session.createDataFrame(rows, "name string, x double")
        .groupBy("name", "x")
        .count()
    )
    assert collect_by_key(
        median_by(counts, ["name"], "x"), "name", "median", "group_size"
    ) == {
        name: (statistics.median(values), len(values))
        for name, values in groups.items()
    }


def test_running_totals_span_range_partitions_with_ties(crowded):
    df = crowded.range(500).withColumn("x", F.col("id") % 3)
    totals = with_global_rank(df, [F.desc("x"), "id"], "rank", sum=F.col("x"))
    sorted_ids = sorted(range(500), key=lambda n: (-(n % 3), n))
    running_sums = list(accumulate(n % 3 for n in sorted_ids))
    assert collect_by_key(totals, "id", "rank", "sum", "sum_of_all") == {
        n: (rank + 1, running_sums[rank], running_sums[-1])
        for rank, n in enumerate(sorted_ids)
    }


def test_sliced_timeline_matches_unsliced_timeline(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice("aaab"),
            at(rng.choice([0, 0.1, 0.25, rng.uniform(0, 9)])),
            n,
            rng.choice([1, 2, None]),
        )
        for n in range(150)
    ]
    updates = spark.createDataFrame(
        [*rows, ("a", None, None, 1)],
        "key string, changed_at timestamp, update_id long, x int",
    )

    def collect_window_values(df, timeline):
        lag_lead_df = timeline.with_next(
            timeline.with_previous(df, "before", "x"), "after", "x"
        )
        counted_df = timeline.with_count(lag_lead_df, "ones", F.col("x") == 1)
        return collect_by_key(counted_df, "update_id", "before", "after", "ones")

    assert collect_window_values(
        with_slice_ids(updates, "key"), SlicedTimeline("key")
    ) == collect_window_values(updates, Timeline("key"))


def test_slices_are_balanced_when_all_updates_share_key_and_timestamp(spark):
    constant_columns = {"key": F.lit("k"), "changed_at": F.lit(at(0))}
    updates = spark.range(3200).toDF("update_id").withColumns(constant_columns)
    assert (
        max(Counter(collect_tuples(with_slice_ids(updates, "key"), "_slice")).values())
        <= 200
    )


def test_connected_components_of_shuffled_chain_star_and_cycle(spark):
    rng = random.Random(4)
    nodes = [f"n{number:03}" for number in rng.sample(range(200), 200)]
    chain = nodes[:120]
    star = nodes[120:190]
    cycle = nodes[190:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], dst) for dst in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    roots = connected_components(spark.createDataFrame(edges * 2, "a string, b string"))
    nodes_by_root = defaultdict(set)
    for node, root in collect_by_key(roots, "node", "root").items():
        nodes_by_root[root] |= {node, root}
    assert nodes_by_root == {
        min(component): set(component) for component in (chain, star, cycle)
    }


def test_concurrent_actions_inherit_local_properties_and_propagate_exceptions(spark):
    context = spark.sparkContext
    context.setLocalProperty("quayside.test", "inherited")
    results = run_concurrently(
        spark, {"property": lambda: context.getLocalProperty("quayside.test")}
    )
    assert results == {"property": "inherited"}
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"fine": lambda: 1, "broken": lambda: 1 / 0})
