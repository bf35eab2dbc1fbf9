"""Classification metrics over true `category` and `predicted` columns. Null predictions count as incorrect."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from textlens.functions.arrays import nested_literal
from textlens.functions.ratios import ratio_or_zero
from textlens.operators.profiles import fill_categories
from textlens.session import checkpoint

METRIC_NAMES = ["precision", "recall", "f1"]


def compute_class_metrics(
    predictions: DataFrame, run_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute counts and metrics per run for each category that appears in it as a label or a prediction."""
    pair_counts = predictions.groupBy(*run_cols, "category", "predicted").agg(
        count("*").alias("n")
    )
    stack_expr = "stack(2, category, n, 0L, if(category = predicted, n, 0), predicted, 0L, n, 0L)"
    count_cols = ["support", "assigned", "correct"]
    class_counts = pair_counts.selectExpr(
        *run_cols, f"{stack_expr} AS (category, {', '.join(count_cols)})"
    ).where("category IS NOT NULL")
    return (
        class_counts.groupBy(*run_cols, "category")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumns(
            {
                "precision": ratio_or_zero("correct", "assigned"),
                "recall": ratio_or_zero("correct", "support"),
                "f1": expr("2 * correct / (assigned + support)"),
            }
        )
    )


def classification_report(predictions: DataFrame) -> DataFrame:
    """Return `compute_class_metrics` as rows of kind 'class', followed by accuracy and macro and weighted averages."""
    class_metrics = checkpoint(compute_class_metrics(predictions))

    def summarize(name: str, metrics: dict[str, Column]) -> DataFrame:
        grouped = class_metrics.groupBy(
            lit("summary").alias("kind"), lit(name).alias("name")
        )
        return grouped.agg(
            F.sum("support").alias("support"),
            *(value.alias(key) for key, value in metrics.items()),
        )

    sections = [
        class_metrics.selectExpr(
            "'class' AS kind",
            "category AS name",
            *METRIC_NAMES,
            "support",
            "assigned",
            "correct",
        ),
        summarize("accuracy", {"f1": F.sum("correct") / F.sum("support")}),
        summarize("macro avg", {name: avg(name) for name in METRIC_NAMES}),
        summarize(
            "weighted avg",
            {
                name: F.sum(col(name) * col("support")) / F.sum("support")
                for name in METRIC_NAMES
            },
        ),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sections)


def format_report(title: str, report: Sequence[Row]) -> str:
    """Format the rows of `classification_report` as a plain-text table."""
    width = max((len(row.name) for row in report), default=0)
    lines = [
        title,
        "",
        " " * width
        + "".join(f"{heading:>11}" for heading in (*METRIC_NAMES, "support")),
    ]
    for kind in ("class", "summary"):
        lines.append("")
        for row in (row for row in report if row.kind == kind):
            metrics = "".join(
                " " * 11 if row[name] is None else f"{row[name]:11.4f}"
                for name in METRIC_NAMES
            )
            lines.append(f"{row.name:>{width}}{metrics}{row.support:11d}")
    return "\n".join(lines) + "\n"


def compute_confusion_matrix(
    predictions: DataFrame, categories: list[str]
) -> DataFrame:
    """Count `letters` for every (true, predicted) pair of `categories`, with `share` normalized by true label."""
    counts = predictions.groupBy("category", "predicted").agg(
        count("*").alias("letters")
    )
    labels = predictions.sparkSession.tvf.explode(
        nested_literal(categories, "array<string>")
    ).toDF("category")
    all_labels_df = counts.unionByName(labels, allowMissingColumns=True)
    matrix_df = fill_categories(all_labels_df, ["category"], categories, "predicted")
    return matrix_df.withColumn(
        "share",
        ratio_or_zero("letters", F.sum("letters").over(Window.partitionBy("category"))),
    )
