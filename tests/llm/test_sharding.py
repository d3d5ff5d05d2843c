"""Tests for shard balance, stability and slot assignment under rendezvous hashing."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tallyweek.llm.sharding import (
    assign_shards,
    find_moved_rows,
    rendezvous_shard,
    write_shards,
)
from tests.llm.corpora import create_corpus_df, odd_rows
from tests.support import collect_sorted_tuples


def assert_contiguous_slots(assigned_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_tuples(assigned_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {3: 1.0, 10: 2.0, 11: 5.0, 12: 0.0}
    counts = dict(
        spark.range(80_000)
        .groupBy(rendezvous_shard(col("id"), weights))
        .count()
        .collect()
    )
    assert counts == pytest.approx({3: 10_000, 10: 20_000, 11: 50_000}, rel=0.03)


def test_resharding_only_moves_rows_to_or_from_changed_shard(spark):
    df = spark.range(50_000)
    equal_weights = dict.fromkeys(range(24), 1.0)
    moved_counts = Counter(
        collect_sorted_tuples(find_moved_rows(df, "id", 24, 25), "to_shard")
    )
    assert moved_counts == pytest.approx({(24,): 2000}, rel=0.08)
    assert set(
        collect_sorted_tuples(
            find_moved_rows(df, "id", 24, equal_weights | {5: 0.0}), "from_shard"
        )
    ) == {(5,)}
    assert set(
        collect_sorted_tuples(
            find_moved_rows(df, "id", 24, equal_weights | {5: 3.0}), "to_shard"
        )
    ) == {(5,)}


def test_assignment_is_independent_of_partitioning_and_key_type(spark):
    baseline_df = assign_shards(spark.range(3000, numPartitions=1), "id", 24)
    expected = collect_sorted_tuples(baseline_df)
    assert_contiguous_slots(baseline_df)
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "37")
    assert (
        collect_sorted_tuples(
            assign_shards(other_session.range(3000).repartition(5), "id", 24)
        )
        == expected
    )
    assert baseline_df.filter(
        rendezvous_shard(col("id").cast("int"), 24) != col("shard")
    ).isEmpty()


def test_assigns_and_writes_all_edge_case_rows(spark, tmp_path):
    docs_df = create_corpus_df(
        spark, odd_rows() + [(99, f"text {i}") for i in range(9)]
    ).withColumn("slot", lit("old"))
    assigned_df = assign_shards(docs_df, "doc_id", 3)
    assert assigned_df.columns == [*docs_df.columns[:-1], "shard", "slot"]
    assert collect_sorted_tuples(
        assigned_df, "doc_id", "text"
    ) == collect_sorted_tuples(docs_df, "doc_id", "text")
    assert (
        assigned_df.select("doc_id", "shard").distinct().count()
        == docs_df.select("doc_id").distinct().count()
    )
    assert_contiguous_slots(assigned_df)
    assert assign_shards(create_corpus_df(spark, []), "doc_id", 3).isEmpty()

    write_shards(assigned_df, f"{tmp_path}/shards")
    columns = ["shard", "slot", "doc_id"]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/shards"), *columns
    ) == collect_sorted_tuples(assigned_df, *columns)


@pytest.mark.parametrize("shards", [0, {1: 0.0}, {1: 1.0, 2: -1.0}])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(col("id"), shards)
