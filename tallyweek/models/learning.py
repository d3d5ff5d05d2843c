"""Spark ML models for affiliate risk prediction, segmentation and traffic source imputation."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_if,
    greatest,
    lead,
    least,
    lit,
    log,
    stddev_pop,
    trim,
    xxhash64,
)

from tallyweek.functions.numbers import clamp, kpi_columns, or_zero, sum_columns
from tallyweek.functions.text import ascii_lower
from tallyweek.operators.frames import with_group_totals
from tallyweek.operators.scorecard import drop_null_affiliate_ids
from tallyweek.operators.trends import with_status
from tallyweek.schemas import PARTNERSHIP_KEY, SCORECARD_KEY
from tallyweek.settings import NCAC_THRESHOLD
from tallyweek.workspace import materialize

SEED = 7

# Costs are clamped to within this factor of the threshold, since outliers beyond it are mostly booking errors.
_COST_RANGE = 8


def predict_red_zone(
    scorecard: DataFrame, threshold: float = NCAC_THRESHOLD
) -> DataFrame:
    """Return each affiliate's red zone probability and actual outcome for its brand's latest week.

    A logistic regression predicts next week's status from the current week's cost and the partnership's
    history to date. It is trained on all earlier weeks; each brand's latest week is held out.
    """
    partnership_window = Window.partitionBy(*PARTNERSHIP_KEY).orderBy("week_name")
    next_week = col("week_name") + 1
    is_red_next_week = (lead("week_name").over(partnership_window) == next_week) & (
        lead("status").over(partnership_window) == "red_zone"
    )
    log_cost = log(clamp(col("ncac") / threshold, 1 / _COST_RANGE, _COST_RANGE))
    history = with_status(scorecard, threshold).select(
        *PARTNERSHIP_KEY,
        next_week.alias("week_name"),
        is_red_next_week.eqNullSafe(True).alias("red_zone"),
        log_cost.alias("cost"),
        avg(log_cost).over(partnership_window).alias("usual_cost"),
        count(log_cost).over(partnership_window).alias("weeks"),
    )
    # To be in the red zone, next week's cost must exceed both the threshold and this week's cost.
    cost_gap = greatest("cost", lit(0.0)) - col("usual_cost")
    features = [
        cost_gap,
        cost_gap * F.abs(cost_gap),
        cost_gap / col("weeks"),
        col("cost"),
        1 / col("weeks"),
    ]
    examples = materialize(
        with_group_totals(history, ["campaign"], held_out_week=F.max("week_name") - 1)
        .filter(col("cost").isNotNull())
        .select(
            *SCORECARD_KEY,
            "held_out_week",
            "red_zone",
            _assemble_feature_vector(features),
        )
    )

    train_df = examples.filter(col("week_name") < col("held_out_week"))
    test_df = examples.filter(col("week_name") == col("held_out_week"))
    train_count, positive_count = train_df.agg(count("*"), count_if("red_zone")).first()
    if 0 < positive_count < train_count:
        estimator = LogisticRegression(regParam=1e-4, tol=1e-4, maxIter=50)
        model = estimator.fit(
            train_df.withColumn("label", col("red_zone").cast("double"))
        )
        test_df = model.transform(test_df).withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
    else:
        test_df = test_df.withColumn(
            "probability", lit((positive_count + 1) / (train_count + 2))
        )
    return test_df.select(*PARTNERSHIP_KEY, "week_name", "red_zone", "probability")


def segment_affiliates(scorecard: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster affiliates by k-means on the standardised logs of cost, order value and new-customer share."""
    measures = ["total_spend", "all_revenue", "all_conversions", "new_conversions"]
    feature_names = ["ncac", "all_aov", "new_customer_share"]
    affiliates = materialize(
        drop_null_affiliate_ids(scorecard)
        .groupBy("affiliate_id")
        .agg(*sum_columns(*measures))
        .filter(least(*map(or_zero, measures)) > 0)
        .select("affiliate_id", *kpi_columns(*feature_names))
    )
    features_df = _add_standardized_features(
        affiliates, [log(name) for name in feature_names]
    )
    # K-means needs at least two distinct points, in which case some standardised feature is positive.
    if features_df.filter(array_max(vector_to_array(col("features"))) > 0).isEmpty():
        return affiliates.withColumn("segment", lit(0))
    model = KMeans(
        k=num_segments, seed=SEED, maxIter=50, tol=1e-2, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def impute_traffic_sources(
    scorecard: DataFrame, traffic: DataFrame, max_examples: int = 200_000
) -> DataFrame:
    """Predict each affiliate's traffic source from its performance using Gaussian naive Bayes.

    Labelled ids that end in 0 or 5 are marked ``held_out`` and excluded from training for evaluation.
    The training set is capped at ``max_examples`` rows, which also bounds the number of labels in the model.
    """
    scorecard_features = {
        "cost": log("ncac"),
        "order_value": log("all_aov"),
        "new_share": log("new_customer_share"),
    }
    traffic_features = {
        "reach": log("hits"),
        "conversion": log("conversions") - log("hits"),
    }
    traffic_means = traffic.groupBy("affiliate_id").agg(
        *_mean_columns(traffic_features)
    )
    affiliates = materialize(
        _center_features_by_brand(scorecard, scorecard_features)
        .join(traffic_means, "affiliate_id", "left")
        .withColumn("known_source", ascii_lower(trim("traffic_source")))
        .withColumn(
            "held_out",
            col("known_source").isNotNull() & col("affiliate_id").rlike(r"[05]\z"),
        )
    )
    examples = _add_standardized_features(
        affiliates, [col(name) for name in (*scorecard_features, *traffic_features)]
    )
    labelled_df = examples.filter(col("known_source").isNotNull() & ~col("held_out"))
    train_df = labelled_df.orderBy(xxhash64("affiliate_id"), "affiliate_id").limit(
        max_examples
    )

    if train_df.isEmpty():
        predictions = examples.withColumn("predicted_source", lit(None).cast("string"))
    else:
        label_indexer = StringIndexer(inputCol="known_source", outputCol="label").fit(
            train_df
        )
        model = NaiveBayes(modelType="gaussian", probabilityCol="").fit(
            label_indexer.transform(train_df)
        )
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol="predicted_source",
            labels=label_indexer.labels,
        )
        predictions = label_decoder.transform(model.transform(examples))
    return predictions.select(
        "affiliate_id", "known_source", "held_out", "predicted_source"
    )


def _center_features_by_brand(
    scorecard: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    """Average each affiliate's features after subtracting brand means, so that brand pricing does not dominate."""
    partnerships = (
        drop_null_affiliate_ids(scorecard)
        .groupBy(*PARTNERSHIP_KEY, "traffic_source")
        .agg(*_mean_columns(features))
    )
    return (
        with_group_totals(
            partnerships,
            ["campaign"],
            **{f"brand_{name}": avg(name) for name in features},
        )
        .groupBy("affiliate_id", "traffic_source")
        .agg(
            *_mean_columns(
                {name: col(name) - col(f"brand_{name}") for name in features}
            )
        )
    )


def _add_standardized_features(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """Add a ``features`` vector of ``columns`` scaled to mean 0 and variance 1, with 0 where null or constant."""
    moments = df.agg(
        *(array(avg(column), stddev_pop(column)) for column in columns)
    ).first()
    standardized = [
        or_zero((column - mean) / stddev) if (stddev or 0) > 1e-9 else lit(0.0)
        for column, (mean, stddev) in zip(columns, moments, strict=True)
    ]
    return df.select("*", _assemble_feature_vector(standardized))


def _mean_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [avg(column).alias(name) for name, column in columns.items()]


def _assemble_feature_vector(columns: Sequence[Column]) -> Column:
    return array_to_vector(array(*columns)).alias("features")
