"""Recommend new affiliates for a brand based on the affiliates of similar brands.

Brands are clustered into communities by label propagation over the brand-affiliate graph (Raghavan
et al., 2007), repeated with different seeds. Each community contributes as candidates its most popular
affiliates that the brand does not yet use, and candidate scores are summed. Every step is linear in the
number of partnerships: no brand or affiliate pairs are generated, however popular an affiliate is.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    log1p,
    min_by,
    sequence,
    sqrt,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tallyweek.operators.frames import (
    top_k,
    union_all,
    with_group_totals,
    with_running_totals,
)
from tallyweek.operators.spend import get_earning_payouts
from tallyweek.schemas import PARTNERSHIP_KEY
from tallyweek.workspace import materialize

NUM_CLUSTERINGS = 8
PROPAGATION_ROUNDS = 2
MIN_AFFILIATES_FOR_HOLDOUT = 5

# An extra clustering puts all brands in one community, as a popularity fallback for short recommendation lists.
_GLOBAL_COMMUNITY = -1
_GLOBAL_COMMUNITY_WEIGHT = NUM_CLUSTERINGS / 2
# Pseudocount added to each community's partnership count to down-weight very small communities.
_SMOOTHING = 50


def recommend_with_holdout(payouts: DataFrame, k: int = 10) -> DataFrame:
    """Run :func:`recommend` with each brand's newest affiliate held out, returned as ``hidden_id`` for evaluation."""
    first_payouts = (
        get_earning_payouts(payouts)
        .groupBy(*PARTNERSHIP_KEY)
        .agg(F.min("report_day").alias("first_day"))
    )
    newest_affiliate = min_by(
        "affiliate_id", struct(-unix_date("first_day"), "affiliate_id")
    )
    partnerships = materialize(
        with_group_totals(
            first_payouts,
            ["campaign"],
            hidden_id=when(count("*") >= MIN_AFFILIATES_FOR_HOLDOUT, newest_affiliate),
        )
    )
    is_holdout = col("affiliate_id").eqNullSafe(col("hidden_id"))
    holdout_df = partnerships.filter(is_holdout).select("campaign", "hidden_id")
    return recommend(partnerships.filter(~is_holdout), k).join(
        holdout_df, "campaign", "left"
    )


def recommend(partnerships: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` new affiliates for each brand, given distinct (campaign, affiliate id) pairs."""
    numbered_df = with_running_totals(
        partnerships.select(*PARTNERSHIP_KEY),
        ["campaign"],
        ["affiliate_id"],
        seat=lit(1),
    )
    edges = materialize(
        with_group_totals(numbered_df, ["affiliate_id"], brands=count("*"))
    )
    global_memberships = edges.filter(col("seat") == 1).select(
        "campaign", lit(_GLOBAL_COMMUNITY).alias("grouping"), lit(0).alias("community")
    )
    memberships = materialize(
        union_all([_detect_communities(edges), global_memberships])
    )
    scores = (
        _generate_candidates(edges, memberships, k)
        .groupBy(*PARTNERSHIP_KEY)
        .agg(F.sum("score").alias("score"))
    )
    recommendations = top_k(scores, ["campaign"], [desc("score"), "affiliate_id"], k)
    return recommendations.select(
        "campaign", "place", "affiliate_id", col("score").cast("double")
    )


def _detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each brand a ``community`` per clustering (``grouping``), omitting brands with no shared affiliates.

    A brand's vote weight grows logarithmically with its affiliate count. An affiliate's weight decreases
    with its brand count, since a widely used affiliate is a weak signal of similarity.
    """
    shared_edges = edges.filter(col("brands") > 1).withColumns(
        {"brand_vote": log1p("seat_total"), "affiliate_vote": 1 / sqrt("brands")}
    )
    brand_labels = (
        shared_edges.withColumn("grouping", explode(lit(list(range(NUM_CLUSTERINGS)))))
        .groupBy("campaign", "grouping")
        .agg(F.min(xxhash64("grouping", "affiliate_id")).alias("community"))
    )
    for _ in range(PROPAGATION_ROUNDS):
        affiliate_labels = _select_top_community(
            shared_edges.join(brand_labels, "campaign"), "affiliate_id", "brand_vote"
        )
        brand_labels = _select_top_community(
            shared_edges.join(affiliate_labels, "affiliate_id"),
            "campaign",
            "affiliate_vote",
        )
    return brand_labels


def _select_top_community(
    votes: DataFrame, node_col: str, weight_col: str
) -> DataFrame:
    """Select the community with the most votes per node and grouping. Decimal sums keep ties deterministic."""
    vote_totals = votes.groupBy(node_col, "grouping", "community").agg(
        F.sum(col(weight_col).cast("decimal(8,6)")).alias("votes")
    )
    order_by = [desc("votes"), xxhash64(node_col, "community")]
    return top_k(vote_totals, [node_col, "grouping"], order_by, 1).select(
        node_col, "grouping", "community"
    )


def _generate_candidates(edges: DataFrame, memberships: DataFrame, k: int) -> DataFrame:
    """From each of a brand's communities, return the ``k`` most popular affiliates that the brand does not use.

    For a brand with n affiliates, these are always in the community's top n + k, so the join looks up
    only those ranks: one per existing partnership (numbered by ``seat``), plus k more.
    """
    community_key = ["grouping", "community"]
    usage_counts = materialize(
        edges.join(memberships, "campaign")
        .groupBy(*community_key, "affiliate_id")
        .count()
    )
    ranked = with_running_totals(
        usage_counts,
        community_key,
        [desc("count"), "affiliate_id"],
        rank=lit(1),
        uses=col("count"),
    )
    weight = when(
        col("grouping") == _GLOBAL_COMMUNITY, _GLOBAL_COMMUNITY_WEIGHT
    ).otherwise(1.0)
    score = (weight * col("count") / (col("uses_total") + _SMOOTHING)).cast(
        "decimal(18,16)"
    )
    community_rankings = ranked.select(
        *community_key, "rank", "affiliate_id", score.alias("score")
    )

    offset_rank = col("seat") + k
    lookup_ranks = sequence(
        when(col("seat") == 1, 1).otherwise(offset_rank), offset_rank
    )
    candidates = (
        edges.select("campaign", explode(lookup_ranks).alias("rank"))
        .join(memberships, "campaign")
        .join(community_rankings, [*community_key, "rank"])
        .join(edges.select(*PARTNERSHIP_KEY), PARTNERSHIP_KEY, "left_anti")
    )
    return top_k(candidates, ["campaign", "grouping"], ["rank"], k)
