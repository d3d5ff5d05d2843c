"""Agency-wide summaries computed in bounded memory, regardless of input size."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from tallyweek.functions.dates import truncate_to_monday
from tallyweek.functions.numbers import safe_divide, exact_sum
from tallyweek.operators.scorecard import drop_null_affiliate_ids
from tallyweek.operators.spend import get_earning_payouts
from tallyweek.schemas import PARTNERSHIP_KEY

# 2^14 registers give a standard error below 1% in at most 16 KB per sketch.
_SKETCH_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
_PERCENTILES = [10, 50, 90]


def build_weekly_sketches(payouts: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the paid affiliates and partnerships for each Monday-to-Sunday week."""
    return (
        get_earning_payouts(payouts)
        .groupBy(truncate_to_monday("report_day").alias("start_date"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("affiliate_id"), _SKETCH_BITS).alias("affiliates"),
            hll_sketch_agg(xxhash64(*PARTNERSHIP_KEY), _SKETCH_BITS).alias(
                "partnerships"
            ),
        )
    )


def estimate_active_by_week(sketches: DataFrame) -> DataFrame:
    """Estimate weekly distinct affiliates and partnerships, and cumulative distinct affiliates.

    The unpartitioned window is safe because it processes one row per week, not the raw payouts.
    """
    cumulative_window = Window.orderBy("start_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return sketches.select(
        "start_date",
        "row_count",
        _estimate_cardinality("affiliates").alias("affiliates"),
        _estimate_cardinality("partnerships").alias("partnerships"),
        _estimate_cardinality(
            hll_union_agg("affiliates").over(cumulative_window)
        ).alias("affiliates_to_date"),
    )


def estimate_active_between(
    sketches: DataFrame, first_monday: date, last_monday: date
) -> DataFrame:
    """Estimate distinct affiliates and partnerships over a range of weeks by merging the stored sketches."""
    return sketches.filter(col("start_date").between(first_monday, last_monday)).agg(
        *(
            _estimate_cardinality(hll_union_agg(name)).alias(name)
            for name in ("affiliates", "partnerships")
        )
    )


def estimate_ncac_quantiles(scorecard: DataFrame) -> DataFrame:
    """Compute approximate percentiles of weekly cost per new customer for each traffic source."""
    quantiles = percentile_approx(
        "ncac", [percentile / 100 for percentile in _PERCENTILES], _RANK_ACCURACY
    )
    return (
        drop_null_affiliate_ids(scorecard)
        .filter(col("ncac").isNotNull())
        .groupBy("traffic_source")
        .agg(
            count("*").alias("affiliate_weeks"),
            *(
                quantiles[i].alias(f"ncac_p{percentile}")
                for i, percentile in enumerate(_PERCENTILES)
            ),
        )
    )


def find_heavy_hitter_affiliates(
    payouts: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Return the affiliates that account for at least ``min_share`` of all positive payouts.

    The default flags an affiliate shortly before it reaches 1%. Map-side aggregation already reduces
    each task to one row per affiliate, so exact shares cost about the same as a sketch.
    """
    affiliate_totals = (
        payouts.filter((col("payout") > 0) & col("network_affiliate_id").isNotNull())
        .groupBy(col("network_affiliate_id").alias("affiliate_id"))
        .agg(F.sum("payout").alias("earned"))
    )
    return (
        affiliate_totals.withColumn(
            "total_payout", affiliate_totals.agg(exact_sum("earned")).scalar()
        )
        .select(
            "affiliate_id",
            safe_divide("earned", "total_payout").alias("estimated_share"),
            "total_payout",
        )
        .filter(col("estimated_share") >= min_share)
    )


def _estimate_cardinality(sketch: Column | str) -> Column:
    """Estimate a sketch's distinct count deterministically.

    An unmerged sketch's estimate depends on update order. After the self-union it depends only on the registers.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
