"""Rank entities, such as a brand's channels, on several metrics at once."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, row_number, when
from pyspark.sql.types import NumericType

from tallyweek.functions.numbers import round_for_comparison
from tallyweek.operators.frames import top_k, unpivot_metrics


def rank_metrics(
    df: DataFrame,
    group: Sequence[str],
    entity_col: str,
    metrics: Sequence[str],
    lower_is_better: Collection[str] = (),
) -> DataFrame:
    """Rank each group's entities from best to worst on every metric, breaking ties by entity.

    Null values are excluded; ``ranked`` is the number of ranked entities. Each ranking is sorted in a
    single task, which suits a brand's channels. Use ``with_running_totals`` to rank unbounded groups.
    """
    metric_window = Window.partitionBy(*group, "metric")
    return _unpivot_non_null_metrics(df, group, entity_col, metrics).select(
        *group,
        "metric",
        entity_col,
        "metric_value",
        row_number()
        .over(metric_window.orderBy(_ranking_score(lower_is_better).desc(), entity_col))
        .alias("place"),
        count("*").over(metric_window).cast("int").alias("ranked"),
    )


def select_top_and_bottom(
    df: DataFrame,
    group: Sequence[str],
    entity_col: str,
    metrics: Sequence[str],
    k: int = 2,
    lower_is_better: Collection[str] = (),
) -> DataFrame:
    """Return each group's top ``k`` and bottom ``k`` entities on every metric."""
    candidates = _unpivot_non_null_metrics(df, group, entity_col, metrics)
    ranked = rank_top_and_bottom_k(
        candidates, [*group, "metric"], _ranking_score(lower_is_better), entity_col, k
    )
    return ranked.select(*group, "metric", "side", "place", entity_col, "metric_value")


def select_latest_top_and_bottom(
    df: DataFrame, week_col: str, entity_col: str, k: int = 2
) -> DataFrame:
    """Apply :func:`select_top_and_bottom` to all numeric columns in the latest week of a single-brand table."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    latest = df.filter(col(week_col) == df.agg(F.max(week_col)).scalar())
    return select_top_and_bottom(
        latest,
        [week_col],
        entity_col,
        [name for name in numeric_cols if name not in (week_col, entity_col)],
        k,
    )


def rank_top_and_bottom_k(
    df: DataFrame, group: Sequence[str], score: Column, entity_col: str, k: int
) -> DataFrame:
    """Return the top and bottom ``k`` rows per group by ``score``, adding ``side`` and ``place``.

    Ties are broken by ascending entity on both sides. In a small group, a row can appear on both.
    """
    exploded = df.withColumn("side", explode(lit(["top", "bottom"])))
    sort_key = when(col("side") == "top", -score).otherwise(score)
    return top_k(exploded, [*group, "side"], [sort_key, entity_col], k)


def top_and_bottom_columns(entity_col: str, k: int) -> list[Column]:
    """Return aggregates that pivot :func:`rank_top_and_bottom_k` output into ``top_1`` through ``bottom_<k>``."""
    return [
        F.max(
            when((col("side") == side) & (col("place") == rank), col(entity_col))
        ).alias(f"{side}_{rank}")
        for side in ("top", "bottom")
        for rank in range(1, k + 1)
    ]


def _unpivot_non_null_metrics(
    df: DataFrame, group: Sequence[str], entity_col: str, metrics: Sequence[str]
) -> DataFrame:
    return unpivot_metrics(df, [*group, entity_col], metrics).filter(
        col("metric_value").isNotNull()
    )


def _ranking_score(lower_is_better: Collection[str]) -> Column:
    sign = when(col("metric").isin(list(lower_is_better)), -1).otherwise(1)
    return round_for_comparison(sign * col("metric_value"))
