"""Test approximations against exact results, solvers against brute force, and ML models on held-out rows."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tallyweek.models import (
    budgets,
    cost_effects,
    estimates,
    learning,
    media_mix,
    recommendations,
)
from tallyweek.plans import models
from tallyweek.plans.definitions import load_definition
from tallyweek.plans.inputs import Inputs
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_dicts,
    collect_sorted_tuples,
)

PAID_DAYS_FROM_CLAUSE = f"FROM ({load_definition('payout_days')}) WHERE payout > 0 AND affiliate_id IS NOT NULL"
# Ground truth per channel: (effect size, weekly carry-over rate, half-saturation spend).
TRUE_CHANNEL_PARAMS = {
    "lasting": (40000, 0.8, 1300),
    "instant": (20000, 0.0, 700),
    "linear": (9000, 0.35, None),
    "idle": (0, 0.0, None),
}


@pytest.fixture(scope="module")
def scorecard(spark, large_dir):
    return Inputs(spark, large_dir).scorecard().checkpoint()


@pytest.fixture(scope="module")
def messy_scorecard(spark, messy_dir):
    return Inputs(spark, messy_dir).scorecard().checkpoint()


def test_active_affiliate_estimates_are_within_five_percent(spark, large_dir):
    pairs_by_week = defaultdict(list)
    paid_days = (
        connect_duckdb(large_dir)
        .execute(f"SELECT campaign, affiliate_id, report_day {PAID_DAYS_FROM_CLAUSE}")
        .fetchall()
    )
    for campaign, affiliate, day in paid_days:
        if day is not None:
            pairs_by_week[day - timedelta(day.weekday())].append((campaign, affiliate))

    estimated = collect_sorted_tuples(models.approx_active_affiliates(spark, large_dir))
    cumulative_ids = set()
    assert [row[:2] for row in estimated] == [
        (week_start, len(rows)) for week_start, rows in sorted(pairs_by_week.items())
    ]
    for week_start, _, *counts in estimated:
        ids = {affiliate for _, affiliate in pairs_by_week[week_start]}
        cumulative_ids |= ids
        assert counts == pytest.approx(
            [len(ids), len(set(pairs_by_week[week_start])), len(cumulative_ids)],
            rel=0.05,
            abs=2,
        )

    march_pairs = {
        pair
        for week_start, rows in pairs_by_week.items()
        if week_start.month == 3
        for pair in rows
    }
    sketches_df = spark.table("tallyweek.weekly_affiliate_sketches")
    march_estimate = estimates.estimate_active_between(
        sketches_df, date(2024, 3, 4), date(2024, 3, 25)
    ).first()
    assert march_estimate.partnerships == pytest.approx(len(march_pairs), rel=0.05)


def test_quantile_rank_error_is_within_one_percent(scorecard):
    costs = defaultdict(list)
    for source, cost in (
        scorecard.dropna(subset=["affiliate_id", "ncac"])
        .select("traffic_source", "ncac")
        .collect()
    ):
        costs[source].append(cost)
    estimated = estimates.estimate_ncac_quantiles(scorecard).collect()
    assert {row[0]: row[1] for row in estimated} == {
        source: len(values) for source, values in costs.items()
    }
    for source, count, *quantiles in estimated:
        for q, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            min_rank = max(math.floor((q - 0.01) * count), 1)
            max_rank = math.ceil((q + 0.01) * count) + 1
            assert value in sorted(costs[source])[min_rank - 1 : max_rank]


def test_heavy_hitter_shares_match_exact_shares(spark, messy_dir):
    payout_by_affiliate = dict(
        connect_duckdb(messy_dir)
        .execute(f"SELECT affiliate_id, sum(payout) {PAID_DAYS_FROM_CLAUSE} GROUP BY 1")
        .fetchall()
    )
    total_payout = sum(payout_by_affiliate.values())
    expected = [
        {
            "affiliate_id": affiliate,
            "estimated_share": float(amount / total_payout),
            "total_payout": total_payout,
        }
        for affiliate, amount in payout_by_affiliate.items()
        if amount / total_payout >= 0.0075
    ]
    assert 0 < len(expected) < len(payout_by_affiliate)
    assert_same_rows(
        collect_dicts(models.approx_heavy_affiliates(spark, messy_dir)), expected
    )


def test_budget_reallocation_preserves_total_and_bounds_for_any_source_count(
    spark, many_tasks
):
    rng = random.Random(2)
    rows = [
        ("many", str(i), rng.lognormvariate(8, 2), rng.lognormvariate(3, 2))
        for i in range(500)
    ]
    rows += [
        ("alone", None, 100.0, 1.0),
        ("flat", "cheap", 300.0, 100.0),
        ("flat", "dear", 400.0, 1.0),
    ]
    rows += [("tied", source, 10.0, 2.0) for source in "abc"]
    schema = "campaign string, traffic_source string, total_spend double, new_conversions double"
    reallocated = budgets.reallocate_budget(
        spark.createDataFrame(rows, schema)
    ).collect()

    assert sorted(
        row.new_budget for row in reallocated if row.campaign != "many"
    ) == pytest.approx([10, 10, 10, 100, 340, 360])
    by_efficiency = sorted(
        (row for row in reallocated if row.campaign == "many"),
        key=lambda row: row.new_conversions / row.total_spend,
    )
    factors = [row.new_budget / row.total_spend for row in by_efficiency]
    assert factors == pytest.approx(sorted(factors))
    assert [factors[0], factors[-1]] == pytest.approx([0.85, 1.2])
    assert sum(row.new_budget for row in by_efficiency) == pytest.approx(
        sum(row.total_spend for row in by_efficiency), rel=1e-9
    )


def test_cost_effects_are_within_one_percent_of_closed_form_solution(scorecard):
    grouped = scorecard.dropna(
        subset=["affiliate_id", "total_spend", "new_conversions"]
    ).groupBy("campaign", "affiliate_id")
    pairs = [
        row
        for row in grouped.sum("total_spend", "new_conversions").collect()
        if min(row[2:]) > 0
    ]
    pair_counts = Counter(
        entity
        for row in pairs
        for entity in (("campaign", row[0]), ("affiliate", row[1]))
    )
    column_index = {entity: i for i, entity in enumerate(pair_counts)}
    design = np.zeros((len(pairs), len(pair_counts)))
    for i, row in enumerate(pairs):
        design[
            i, [column_index["campaign", row[0]], column_index["affiliate", row[1]]]
        ] = 1
    log_costs = np.log([float(row[2] / row[3]) for row in pairs])
    effects = np.linalg.solve(
        design.T @ design + np.eye(len(pair_counts)),
        design.T @ (log_costs - log_costs.mean()),
    )

    fitted = cost_effects.fit_cost_effects(scorecard).collect()
    assert {row[:2]: row.pairs for row in fitted} == pair_counts
    assert [row.cost_factor for row in fitted] == pytest.approx(
        [math.exp(effects[column_index[row[:2]]]) for row in fitted], rel=0.01
    )


def simulate_media(num_weeks: int = 156) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Simulate weekly spend and incremental revenue for each channel in ``TRUE_CHANNEL_PARAMS``."""
    rng, series = np.random.default_rng(4), {}
    for channel, (effect, carry_over, half_saturation) in TRUE_CHANNEL_PARAMS.items():
        spend = rng.lognormal(7, 0.8, num_weeks) * (rng.random(num_weeks) > 0.15)
        adstock = np.convolve(
            spend, (1 - carry_over) * carry_over ** np.arange(num_weeks)
        )[:num_weeks]
        series[channel] = spend, effect * adstock / (
            adstock + half_saturation if half_saturation else 1000
        )
    return series


def assert_recovers_channel_params(rows):
    fitted = {row.channel: row for row in rows}
    for channel, (_, carry_over, half_saturation) in TRUE_CHANNEL_PARAMS.items():
        assert fitted[channel].carry_over == pytest.approx(carry_over, abs=0.03)
        assert fitted[channel].half_saturation_spend == (
            half_saturation and pytest.approx(half_saturation, rel=0.3)
        )
        assert fitted[channel].caused_revenue == pytest.approx(
            simulate_media()[channel][1].sum(), rel=0.12
        )
        assert fitted[channel].at_limit is False
    assert fitted["linear"].proposed_weekly_spend > fitted["linear"].weekly_spend
    assert fitted["idle"].proposed_weekly_spend == pytest.approx(
        0.85 * fitted["idle"].weekly_spend
    )
    assert (fitted["new"].caused_revenue, fitted["new"].proposed_weekly_spend) == (
        None,
        500,
    )
    assert sum(
        row.proposed_weekly_spend - row.weekly_spend for row in rows
    ) == pytest.approx(0, abs=1e-6)
    assert sum(row.weekly_revenue_gain or 0 for row in rows) > 0


def test_media_mix_recovers_true_params_from_channel_or_total_revenue(spark):
    rng = np.random.default_rng(1)
    series = simulate_media()
    schema = "campaign string, channel string, week_no int, spend double, {} double"

    def add_baseline_and_noise(incremental):
        return (
            incremental
            + 9000
            + 2000 * np.sin(np.arange(156) * math.tau / 52 + 1)
            + rng.normal(0, 100, 156)
        ).tolist()

    rows = [("b", "new", 1, 500.0, 900.0)] + [
        ("a", channel, week, *values)
        for channel, (spend, incremental) in series.items()
        for week, values in enumerate(
            zip(spend.tolist(), add_baseline_and_noise(incremental), strict=True)
        )
    ]
    channel_df = spark.createDataFrame(rows, schema.format("all_revenue"))
    assert_recovers_channel_params(media_mix.fit_channel_mix(channel_df).collect())

    half_spend_rows = [(*row[:3], row[3] / 2, None) for row in rows if row[3]]
    revenue_rows = [
        ("a", None, week, None, total)
        for week, total in enumerate(
            add_baseline_and_noise(sum(c for _, c in series.values()))
        )
    ]
    duplicated_rows = (half_spend_rows + revenue_rows) * 2 + [("c", None, 1, None, 5.0)]
    history_df = spark.createDataFrame(duplicated_rows, schema.format("revenue"))
    assert_recovers_channel_params(media_mix.fit_brand_mix(history_df).collect())


def test_duplicate_payouts_do_not_change_distinct_count_estimates(spark):
    payouts_df = spark.range(20_000, numPartitions=1).selectExpr(
        "'a' AS campaign",
        "'2024-07-02' AS report_date",
        "string(id) AS network_affiliate_id",
        "1 AS payout",
    )
    original_df, duplicated_df = (
        estimates.build_weekly_sketches(df).checkpoint()
        for df in (payouts_df, payouts_df.union(payouts_df))
    )
    assert (
        estimates.estimate_active_by_week(original_df).first()[2:]
        == estimates.estimate_active_by_week(duplicated_df).first()[2:]
    )
    date_range = date(2024, 7, 1), date(2024, 7, 1)
    assert (
        estimates.estimate_active_between(original_df, *date_range).first()
        == estimates.estimate_active_between(duplicated_df, *date_range).first()
    )


def test_red_zone_model_meets_auc_threshold_on_held_out_week(scorecard):
    rows = learning.predict_red_zone(scorecard).collect()
    positives, negatives = (
        np.array([row.probability for row in rows if row.red_zone == outcome])
        for outcome in (True, False)
    )
    assert min(len(positives), len(negatives)) >= 300
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.62


def test_segments_are_compact_clusters(scorecard):
    rows = learning.segment_affiliates(scorecard).collect()
    log_features = np.log([row[1:4] for row in rows])
    segments = np.array([row.segment for row in rows])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.9
    assert ((points - centroids[segments]) ** 2).sum() <= 0.6 * (points**2).sum()


def test_source_imputation_beats_majority_baseline_without_label_leakage(
    spark, scorecard, large_dir
):
    traffic_df = Inputs(spark, large_dir)["affiliate_traffic"]
    imputed_df = learning.impute_traffic_sources(scorecard, traffic_df)
    rows = imputed_df.collect()
    held_out = [row for row in rows if row.held_out]
    assert len(held_out) >= 100
    assert {row.predicted_source for row in rows} <= {
        row.known_source for row in rows if not row.held_out
    } - {None}
    num_correct = sum(row.predicted_source == row.known_source for row in held_out)
    assert num_correct - max(
        Counter(row.known_source for row in held_out).values()
    ) >= 0.15 * len(held_out)

    masked_source = when(col("affiliate_id").rlike("[05]$"), "secret").otherwise(
        col("traffic_source")
    )
    masked_imputed_df = learning.impute_traffic_sources(
        scorecard.withColumn("traffic_source", masked_source), traffic_df
    )
    assert collect_sorted_tuples(
        masked_imputed_df, "affiliate_id", "predicted_source"
    ) == collect_sorted_tuples(imputed_df, "affiliate_id", "predicted_source")


def test_models_handle_single_affiliate_week(spark, messy_scorecard, messy_dir):
    single_row_df = (
        messy_scorecard.filter("affiliate_id = '7' AND ncac > 0 AND all_aov > 0")
        .limit(1)
        .checkpoint()
    )
    traffic_df = Inputs(spark, messy_dir)["affiliate_traffic"]
    assert collect_sorted_tuples(
        learning.segment_affiliates(single_row_df), "segment"
    ) == [(0,)]
    assert collect_sorted_tuples(
        learning.impute_traffic_sources(single_row_df, traffic_df), "predicted_source"
    ) == [("b + a,, b",)]
    blank_source_df = single_row_df.withColumn("traffic_source", lit(" "))
    assert collect_sorted_tuples(
        learning.impute_traffic_sources(blank_source_df, traffic_df)
    ) == [("7", "", False, "")]
    unlabelled_df = single_row_df.withColumn("traffic_source", lit(None).cast("string"))
    assert collect_sorted_tuples(
        learning.impute_traffic_sources(unlabelled_df, traffic_df)
    ) == [("7", None, False, None)]
    assert collect_sorted_tuples(
        cost_effects.fit_cost_effects(single_row_df), "cost_factor"
    ) == [(1.0,), (1.0,)]


@pytest.mark.parametrize("size", ["messy_dir", "large_dir"])
def test_recommendations_are_complete_and_beat_popularity_baseline(
    spark, request, size
):
    data_dir = request.getfixturevalue(size)
    newest_first_sql = (
        f"SELECT campaign, affiliate_id {PAID_DAYS_FROM_CLAUSE} AND report_day IS NOT NULL "
        "GROUP BY ALL ORDER BY min(report_day) DESC, affiliate_id"
    )
    affiliates_by_campaign = defaultdict(list)
    for campaign, affiliate in (
        connect_duckdb(data_dir).execute(newest_first_sql).fetchall()
    ):
        affiliates_by_campaign[campaign].append(affiliate)
    held_out = {
        campaign: affiliates.pop(0)
        for campaign, affiliates in affiliates_by_campaign.items()
        if len(affiliates) >= 5
    }
    campaign_counts = Counter(
        affiliate
        for affiliates in affiliates_by_campaign.values()
        for affiliate in affiliates
    )
    by_popularity = sorted(
        campaign_counts, key=lambda affiliate: (-campaign_counts[affiliate], affiliate)
    )

    recs_by_campaign = defaultdict(list)
    for row in (
        models.affiliate_recommendations(spark, data_dir).orderBy("place").collect()
    ):
        recs_by_campaign[row.campaign].append(row)
    hits = baseline_hits = 0
    for campaign, affiliates in affiliates_by_campaign.items():
        candidates = [
            affiliate for affiliate in by_popularity if affiliate not in affiliates
        ]
        rows, recommended_ids = recs_by_campaign[campaign], {
            row.affiliate_id for row in recs_by_campaign[campaign]
        }
        assert [row.place for row in rows] == list(range(1, len(recommended_ids) + 1))
        assert len(recommended_ids) == min(
            10, len(candidates)
        ) and recommended_ids <= set(candidates)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert all(row.hidden_id == held_out.get(campaign) for row in rows)
        hits += held_out.get(campaign) in recommended_ids
        baseline_hits += held_out.get(campaign) in candidates[:10]
    assert len(held_out) < 200 or hits > 1.2 * baseline_hits


def test_recommends_all_remaining_affiliates_when_few_candidates_exist(
    spark, many_tasks
):
    pairs = [("giant", f"{i:03}") for i in range(300)] + [
        ("small", f"{i:03}") for i in range(250, 303)
    ]
    recommended_df = recommendations.recommend(
        spark.createDataFrame(pairs, "campaign string, affiliate_id string")
    )
    assert collect_sorted_tuples(
        recommended_df.filter("campaign = 'giant'"), "affiliate_id"
    ) == [("300",), ("301",), ("302",)]
