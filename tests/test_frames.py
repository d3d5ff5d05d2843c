"""Compare the distributed DataFrame operators with brute-force references."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tallyweek.operators.components import connected_components
from tallyweek.operators.frames import with_group_totals, with_running_totals
from tests.support import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_running_totals_span_range_partitions_of_a_large_group(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice(["big"] * 8 + ["small", None]), i, rng.choice([None, -2, 0, 5]))
        for i in range(2000)
    ]
    df = spark.createDataFrame(rows, "brand string, at int, amount int")
    totals_df = with_running_totals(
        df, ["brand"], [desc("at")], place=lit(1), earned=col("amount")
    )

    expected = []
    for brand in ("big", "small", None):
        brand_rows = [row for row in reversed(rows) if row[0] == brand]
        running_totals = list(accumulate(row[2] or 0 for row in brand_rows))
        expected += [
            (row[1], i + 1, running_totals[i], running_totals[-1])
            for i, row in enumerate(brand_rows)
        ]
    assert collect_sorted_tuples(
        totals_df, "at", "place", "earned", "earned_total"
    ) == sorted(expected)


def test_group_totals_treat_null_as_a_group(spark):
    df = spark.createDataFrame(
        [(None, 1), (None, 2), ("a", 4)], "brand string, amount int"
    )
    totals_df = with_group_totals(df, ["brand"], whole=F.sum("amount"))
    assert collect_sorted_tuples(totals_df) == [(None, 1, 3), (None, 2, 3), ("a", 4, 4)]


def test_iteration_does_not_inflate_plan_size_estimates(spark):
    edges_df = spark.range(1, 40).selectExpr("id AS node", "id - 1 AS root")
    plan_stats = (
        connected_components(edges_df)
        ._jdf.queryExecution()
        .optimizedPlan()
        .stats()
        .simpleString()
    )
    assert "KiB" in plan_stats


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(1500), 1500)
    chain = nodes[:600]
    star = nodes[600:1200]
    cycle = nodes[1200:1498]
    pair = nodes[1498:]
    ascending_chain = list(range(2000, 2300))
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], node) for node in star[1:]),
        tuple(pair),
        tuple(pair),
    ]
    edges += [
        *zip(cycle, cycle[1:] + cycle[:1], strict=True),
        *zip(ascending_chain, ascending_chain[1:], strict=False),
    ]

    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node int, root int"
    )
    components = (chain, star, cycle, pair, ascending_chain)
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_tuples(connected_components(edges_df)) == sorted(expected)
