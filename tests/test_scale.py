"""Test the utilities that let jobs scale to large, skewed data."""

import itertools
import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from phrasewell import session
from phrasewell.scale.as_of import find_next_events
from phrasewell.scale.columns import with_computed
from phrasewell.scale.components import connected_components
from phrasewell.scale.frequent import find_frequent_values
from phrasewell.scale.ranking import (
    number_rows,
    rank_within_groups,
    with_running_totals,
    top_k,
)
from phrasewell.scale.scratch import scratch_tables
from phrasewell.scale.snapshots import join_by_frequency, join_selective, snapshot
from phrasewell.scale.tiles import tiled_join
from phrasewell.sources.filesystem import Folder
from tests.comparison import assert_same_rows, physical_plan, collect_rows
from tests.samples import at, create_df


@pytest.fixture(scope="module")
def spread_out(session_with):
    """Return a session with partition coalescing disabled and low broadcast and skew thresholds."""
    return session_with(
        {
            session.BROADCAST_SETTING: "200",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


def generate_skewed_rows(n_rows=3000):
    """Generate (key, value) rows with distinct values in random order, a third of them with key 0."""
    rng = random.Random(1)
    return [
        (rng.randint(1, 99) if v % 3 else 0, v)
        for v in rng.sample(range(n_rows), n_rows)
    ]


@pytest.fixture(scope="module")
def skewed(spread_out):
    return create_df(spread_out, "key bigint, value bigint", generate_skewed_rows())


def expected_ranks():
    groups = itertools.groupby(sorted(generate_skewed_rows()), key=lambda row: row[0])
    return [
        (*row, rank) for _, rows in groups for rank, row in enumerate(rows, start=1)
    ]


def test_rows_are_numbered_in_order_across_partitions(skewed):
    numbered_df = number_rows(skewed, ["value"], "number")
    assert [(row.value + 1, row.number) for row in numbered_df.collect()] == [
        (number, number) for number in range(1, 3001)
    ]
    assert numbered_df.select(F.spark_partition_id()).distinct().count() == 8


def test_running_totals(skewed):
    totals_df = with_running_totals(
        skewed, ["value"], so_far=F.col("value"), n=F.lit(1)
    )
    expected = [
        (key, value, value * (value + 1) // 2, value + 1)
        for key, value in generate_skewed_rows()
    ]
    assert_same_rows(totals_df, expected)


def test_skewed_group_is_ranked_without_window(skewed):
    ranked_df = rank_within_groups(skewed, ["key"], ["value"])
    assert_same_rows(ranked_df, expected_ranks())
    assert "Window" not in physical_plan(ranked_df)


@pytest.mark.parametrize("k", [3, 1001])
def test_top_k(skewed, k):
    top_k_df = top_k(skewed, ["key"], ["value"], k)
    assert_same_rows(top_k_df, [row for row in expected_ranks() if row[2] <= k])
    assert ("row_number(), 3, Partial" in physical_plan(top_k_df)) == (k == 3)


def test_broadcasts_only_tables_within_size_threshold(spread_out):
    def get_lookup_plan(text_length: int) -> str:
        nested_col = F.array(F.struct(F.repeat(F.lit("x"), text_length).alias("text")))
        table = snapshot(spread_out.range(1).select("id", nested_col.alias("nested")))
        return physical_plan(spread_out.range(9).join(table.lookup, "id"))

    assert "BroadcastHashJoin" in get_lookup_plan(10)
    assert "SortMergeJoin" in get_lookup_plan(1000)


def test_shuffled_lookup_join_splits_skewed_partition(spread_out, skewed):
    table = snapshot(spread_out.range(100).toDF("key"))
    counts_df = skewed.join(table.lookup, "key").groupBy("key", "value").count()
    assert len(counts_df.collect()) == 3000
    assert "skew=true" in physical_plan(counts_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_broadcasts_hot_keys_when_full_table_is_too_large(skewed, how):
    counts = Counter(key for key, _ in generate_skewed_rows() if key != 5)
    table = snapshot(skewed.filter("key != 5").groupBy("key").count())
    joined_df = join_by_frequency(skewed, table, "key", "count", how)
    expected = [(key, value, counts.get(key)) for key, value in generate_skewed_rows()]
    assert_same_rows(joined_df, [row for row in expected if row[2] or how == "left"])
    assert "BroadcastHashJoin" in physical_plan(
        joined_df
    ) and "SortMergeJoin" in physical_plan(joined_df)


def test_unmatched_rows_are_dropped_before_shuffle(spread_out, skewed):
    wide_table = snapshot(
        spread_out.range(3, 6).select(F.col("id").alias("key"), F.lit("x" * 500))
    )
    joined_df = join_selective(skewed, wide_table, "key").select("key", "value")
    assert_same_rows(
        joined_df, [row for row in generate_skewed_rows() if 3 <= row[0] < 6]
    )
    assert "LeftSemi, BuildRight" in physical_plan(joined_df)
    assert "SortMergeJoin" in physical_plan(joined_df)


def test_tiled_join_distributes_hot_key_across_tasks(spark):
    rows = generate_skewed_rows(240)
    left_df, right_df = (
        create_df(spark, f"key bigint, {side} bigint", rows) for side in "ab"
    )
    actual = collect_rows(
        tiled_join(left_df, right_df, "key", 10).withColumn(
            "task", F.spark_partition_id()
        )
    )
    expected = [
        (left_key, a, b)
        for left_key, a in rows
        for right_key, b in rows
        if left_key == right_key
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert max(Counter(row[3] for row in actual).values()) < len(actual) / 3


def test_frequent_values_are_counted_exactly(skewed):
    counts = Counter(key for key, _ in generate_skewed_rows())
    expected = [(key, count) for key, count in counts.items() if count >= 26]
    assert_same_rows(find_frequent_values(skewed, "key", 26, 3000), expected)


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((n, n + 1) for n in range(1000, 1300))]
    edges += [
        *((599, n) for n in range(500, 599)),
        (700, 701),
        (701, 702),
        (702, 700),
        (701, 700),
    ]
    groups = [range(200), range(1000, 1301), range(500, 600), range(700, 703)]
    components_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    assert_same_rows(
        components_df, [(node, group[0]) for group in groups for node in group]
    )


def test_next_events_are_strictly_later_and_ties_break_by_smallest_row(spread_out):
    rng = random.Random(3)
    lookup_rows = {
        (rng.choice("abc"), at(minutes=5 * rng.randint(0, 60))) for _ in range(150)
    }
    events = [
        (rng.choice("ab"), at(minutes=5 * rng.randint(0, 50)), n) for n in range(60)
    ]
    expected = []
    for key, lookup_ts in lookup_rows:
        later_events = [
            (ts, n)
            for event_key, ts, n in events
            if event_key == key and ts > lookup_ts
        ]
        if later_events:
            expected.append((key, lookup_ts, min(later_events)))
    actual_df = find_next_events(
        create_df(spread_out, "key string, at timestamp", lookup_rows),
        create_df(spread_out, "key string, at timestamp, n int", events),
        "key",
    )
    assert_same_rows(actual_df, expected)


def test_computed_column_is_not_inlined_downstream(spark):
    df = with_computed(spark.range(3), id=F.split(F.col("id").cast("string"), ","))
    exploded_df = df.filter(F.size("id") > 0).select(F.explode("id"))
    assert physical_plan(exploded_df).count("split(") == 1


def test_snapshot_writes_reliable_checkpoint_to_checkpoint_dir(spark):
    rdd = snapshot(spark.range(3)).rows._jdf.queryExecution().analyzed().rdd()
    assert (
        rdd.getCheckpointFile().get().startswith(spark.sparkContext.getCheckpointDir())
    )


def test_ranks_are_deterministic_after_shuffle_output_loss(skewed):
    ranked_df = rank_within_groups(skewed, ["key"], ["value"])
    ranked_df.collect()
    spark_env = ranked_df.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(ranked_df.collect(), expected_ranks())


@pytest.mark.parametrize("configured", [None, "hdfs://cluster/checkpoints"])
def test_cluster_uses_configured_checkpoint_dir_without_local_fallback(configured):
    checkpoint_dirs = []
    mock_spark = SimpleNamespace(
        conf=SimpleNamespace(get=lambda *_: configured),
        sparkContext=SimpleNamespace(
            master="yarn",
            environment={},
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        ),
    )
    if configured:
        session.prepare(mock_spark)
    else:
        with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
            session.prepare(mock_spark)
    assert checkpoint_dirs == ([configured] if configured else [])


def test_scratch_tables_and_settings_are_cleaned_up_on_exit(spark):
    original_conf = dict(spark.conf.getAll)
    with scratch_tables(spark) as materialize:
        scratch_df = materialize(spark.range(5))
        folder = Folder(spark, scratch_df.inputFiles()[0])
        assert scratch_df.count() == 5 and folder.exists()
    assert not folder.exists()
    assert not any(
        "fileCleanup" in name
        for name in spark.conf.getAll.keys() - original_conf.keys()
    )


def test_size_estimates_do_not_compound_over_iterations(spark):
    state, estimates = snapshot(spark.range(3)), []
    for _ in range(3):
        state = snapshot(state.rows.join(state.lookup, "id")).for_next_iteration()
        estimates.append(
            state.rows._jdf.queryExecution().optimizedPlan().stats().toString()
        )
    assert state.rows.count() == 3 and len(set(estimates)) == 1
