"""Distributions of non-negative numeric features: exact quantiles, histograms and density curves.

All start from `value_counts`, which aggregates the letters to one row per group, feature and distinct value. The texts
are therefore scanned only once, and frequent values or large groups do not cause data skew.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log1p,
    map_from_arrays,
    percentile_approx,
)

from textlens.operators.joins import broadcast_if_small
from textlens.session import checkpoint

# Quantiles are located in two steps: first among log-scale buckets about 0.1% wide, then within a bucket.
BUCKETS_PER_LOG_UNIT = 1024
# Values in the same bin are replaced by their mean before smoothing, which changes a density by less than 0.1%.
BINS_PER_BANDWIDTH = 64


def value_counts(
    letters: DataFrame, features: list[str], group_cols: list[str]
) -> DataFrame:
    """Count `letters` per group, feature and value, excluding null groups and values."""
    unpivoted_df = letters.unpivot(group_cols, features, "feature", "value")
    grouped = unpivoted_df.groupBy(
        *group_cols, "feature", col("value").cast("double").alias("value")
    )
    # Drop nulls after the checkpoint; otherwise predicate pushdown would compute every feature twice.
    return checkpoint(grouped.agg(count("*").alias("letters"))).dropna()


def _get_group_columns(counts: DataFrame) -> list[str]:
    return [name for name in counts.columns if name not in ("value", "letters")]


def _compute_value_range(counts: DataFrame) -> DataFrame:
    stats_df = counts.groupBy(_get_group_columns(counts)).agg(
        expr("sum(letters) AS total"),
        expr("sum(value * letters) / sum(letters) AS mean"),
        expr("min(value) AS minimum"),
        expr("max(value) AS maximum"),
    )
    return broadcast_if_small(stats_df)


def compute_summary_stats(counts: DataFrame) -> DataFrame:
    """Compute each group's `total` letter count, mean, minimum, maximum and sample standard deviation."""
    stats_df = _compute_value_range(counts)
    std = expr(
        "sqrt(try_divide(sum(letters * pow(value - mean, 2)), total - 1)) AS std"
    )
    return (
        counts.join(stats_df, _get_group_columns(counts))
        .groupBy(stats_df.columns)
        .agg(std)
    )


def compute_exact_quantiles(
    counts: DataFrame, quantiles: dict[str, float]
) -> DataFrame:
    """Compute each group's `letters` count and one column per named quantile, exact with linear interpolation.

    No task sorts a whole group. Cumulative counts identify the buckets that contain a target rank, and only the
    values in those buckets are sorted.
    """
    group_cols = _get_group_columns(counts)
    ranks = {name: f"{quantile}D * (total - 1)" for name, quantile in quantiles.items()}
    bucketed_df = counts.withColumn(
        "band", floor(log1p("value") * BUCKETS_PER_LOG_UNIT)
    )
    buckets = bucketed_df.groupBy(*group_cols, "band").agg(
        F.sum("letters").alias("in_band")
    )
    group_window = Window.partitionBy(group_cols)
    buckets = buckets.withColumns(
        {
            "total": F.sum("in_band").over(group_window),
            "below": F.sum("in_band").over(group_window.orderBy("band"))
            - col("in_band"),
        }
    )
    target_buckets = buckets.where(
        " OR ".join(
            f"({rank} > below - 1 AND {rank} < below + in_band)"
            for rank in ranks.values()
        )
    )
    bucket_window = Window.partitionBy(*group_cols, "band").orderBy("value")
    ranked_df = bucketed_df.join(
        broadcast_if_small(target_buckets), [*group_cols, "band"]
    ).withColumn("through", col("below") + F.sum("letters").over(bucket_window))
    quantile_cols = []
    for name, rank in ranks.items():
        lower, upper = (
            f"min(value) FILTER (WHERE through > {round_fn}({rank}))"
            for round_fn in ("floor", "ceil")
        )
        quantile_cols.append(
            expr(f"{lower} + ({rank} - floor({rank})) * ({upper} - {lower})").alias(
                name
            )
        )
    return (
        ranked_df.groupBy(*group_cols, "total")
        .agg(*quantile_cols)
        .withColumnRenamed("total", "letters")
    )


def summary(letters: DataFrame, features: list[str]) -> DataFrame:
    """Return each feature's count, mean, standard deviation and five-number summary (null if the count is zero)."""
    counts = value_counts(letters, features, [])
    stats_df = compute_summary_stats(counts).join(
        compute_exact_quantiles(counts, {"q25": 0.25, "q50": 0.5, "q75": 0.75}),
        "feature",
    )
    feature_names_df = letters.sparkSession.tvf.explode(lit(features)).toDF("feature")
    columns = [
        "feature",
        "letters",
        "mean",
        "std",
        "minimum",
        "q25",
        "q50",
        "q75",
        "maximum",
    ]
    return (
        feature_names_df.join(stats_df, "feature", "left")
        .fillna({"letters": 0})
        .select(columns)
    )


def compute_histogram(counts: DataFrame, num_bins: int) -> DataFrame:
    """Compute counts and densities for `num_bins` equal-width bins over each group's range, including empty bins."""
    group_cols = _get_group_columns(counts)
    padding = "if(minimum = maximum, 0.5D, 0)"
    ranges = _compute_value_range(counts).selectExpr(
        *group_cols,
        "total",
        f"minimum - {padding} AS low",
        f"maximum + {padding} AS high",
    )
    bin_index = expr(
        f"int(least(floor((value - low) * {num_bins} / (high - low)), {num_bins - 1})) AS bin"
    )
    binned_df = counts.join(ranges, group_cols).select(
        *ranges.columns, bin_index, "letters"
    )
    empty_bins = ranges.selectExpr(
        "*", f"explode(sequence(0, {num_bins - 1})) AS bin", "0 AS letters"
    )
    histogram_df = (
        binned_df.unionByName(empty_bins)
        .groupBy(*ranges.columns, "bin")
        .agg(F.sum("letters").alias("letters"))
    )
    width = f"((high - low) / {num_bins})"
    return histogram_df.selectExpr(
        *group_cols,
        "bin",
        f"low + bin * {width} AS bin_start",
        "letters",
        f"letters / (total * {width}) AS density",
    )


def estimate_density_curves(counts: DataFrame, num_points: int) -> DataFrame:
    """Estimate Gaussian kernel densities using Scott's rule, on a grid extending three bandwidths past the data."""
    group_cols = _get_group_columns(counts)
    kde_params = (
        compute_summary_stats(counts)
        .where("minimum < maximum")
        .withColumn("bandwidth", expr("std * pow(total, -0.2D)"))
    )
    kde_params = kde_params.selectExpr(
        *group_cols,
        "bandwidth",
        "minimum - 3 * bandwidth AS low",
        "maximum + 3 * bandwidth AS high",
    )
    binned_df = (
        counts.join(broadcast_if_small(kde_params), group_cols)
        .groupBy(
            *kde_params.columns,
            expr(f"floor((value - low) / bandwidth * {BINS_PER_BANDWIDTH}) AS pool"),
        )
        .agg(
            expr("sum(value * letters) / sum(letters) AS centre"),
            expr("sum(letters) AS pooled"),
        )
    )
    grid_df = binned_df.withColumn(
        "grid_point", expr(f"explode(sequence(0, {num_points - 1}))")
    ).withColumn("x", expr(f"low + grid_point * (high - low) / {num_points - 1}"))
    kernels = expr(
        "sum(pooled * exp(-pow((x - centre) / bandwidth, 2) / 2)) / (sum(pooled) * bandwidth)"
    )
    density = (kernels / math.sqrt(2 * math.pi)).alias("density")
    return grid_df.groupBy(*group_cols, "grid_point", "x", "bandwidth").agg(density)


def compute_approx_percentiles(
    letters: DataFrame, features: list[str], percentiles: list[int], accuracy: int
) -> DataFrame:
    """Estimate percentiles per category and feature to a rank error of 1/`accuracy`, in one pass with fixed memory."""
    quantiles = [percentile / 100 for percentile in percentiles]
    sketches = letters.where("category IS NOT NULL").groupBy("category")
    sketches = sketches.agg(
        count("*").alias("letters"),
        *(
            percentile_approx(name, quantiles, accuracy).alias(name)
            for name in features
        ),
    )
    estimates = sketches.unpivot(
        ["category", "letters"], features, "feature", "estimates"
    )
    pairs = explode(map_from_arrays(lit(percentiles), "estimates")).alias(
        "pct", "estimate"
    )
    return estimates.select("*", pairs).select(
        "category", "feature", "pct", "letters", "estimate"
    )
