"""Multinomial naive Bayes, fitted with one aggregation and scored with one join.

Spark ML's implementation also smooths the class priors, and holds a dense feature-by-class matrix on one machine. This
model is stored as a DataFrame, so it scales to the uncapped count vocabulary.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, zip_with
from pyspark.sql.types import StructType

from textlens.functions.arrays import nested_literal
from textlens.functions.sparse import matrix_rows, get_parent_indices
from textlens.models.training import TrainingSet
from textlens.operators.joins import KEYS, map_with_lookup
from textlens.operators.summation import KeyedSums, merge_keyed_sums, blocks, sum_by_key
from textlens.session import checkpoint, run_concurrently
from textlens.sources import files

# Log scores within this tolerance of the maximum count as tied; ties go to the lowest class index.
TIE_MARGIN = 1e-9
VARIANT = "variant"
SUMS_PER_GROUP = 2**19


def _ensure_variant_column(df: DataFrame) -> DataFrame:
    return df if VARIANT in df.columns else df.withColumn(VARIANT, lit(0))


def _sum_features_by_class(
    df: DataFrame, num_features: int, num_classes: int
) -> DataFrame:
    """Return one row per variant and feature, with the feature's per-class totals in `sums`."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyedSums]:
        for batch in blocks(batches):
            offsets = (
                batch[VARIANT].to_numpy().astype(np.int64) * num_features * num_classes
                + batch["label"].to_numpy()
            )
            indices = batch["indices"].flatten().to_numpy().astype(np.int64)
            keys = offsets[get_parent_indices(batch["indices"])] + indices * num_classes
            yield merge_keyed_sums([(keys, batch["values"].flatten().to_numpy())])

    def pivot_by_class(keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        feature_keys, row_indices = np.unique(keys // num_classes, return_inverse=True)
        table = np.zeros((len(feature_keys), num_classes))
        table[row_indices, keys % num_classes] = sums
        variants, indices = np.divmod(feature_keys, num_features)
        return pa.record_batch(
            {
                VARIANT: variants.astype(np.int32),
                "term_index": indices,
                "sums": matrix_rows(table),
            }
        )

    keys_per_group = math.ceil(SUMS_PER_GROUP / num_classes) * num_classes
    labelled_df = df.where("label IS NOT NULL").select(
        VARIANT, "label", "indices", "values"
    )
    schema = f"{VARIANT} int, term_index bigint, sums array<double>"
    return sum_by_key(
        labelled_df,
        compute_partial_sums,
        lambda keys: keys // keys_per_group,
        pivot_by_class,
        schema,
    )


@dataclass(frozen=True)
class NaiveBayes:
    smoothing: float = 1.0

    def fit(self, train: TrainingSet, num_variants: int = 1) -> "NaiveBayesModel":
        """Fit one model, or one per variant in a single pass if the rows have a `variant` column."""
        df = _ensure_variant_column(train.rows)
        sums_df = _sum_features_by_class(df, max(train.width, 1), max(train.classes, 1))
        label_counts = df.groupBy(VARIANT, "label").agg(F.count("*").alias("letters"))
        sums_df, label_counts = run_concurrently(
            df.sparkSession, [lambda: checkpoint(sums_df), label_counts.collect]
        )
        class_counts, feature_totals = (
            [[0] * train.classes for _ in range(num_variants)] for _ in range(2)
        )
        for row in label_counts:
            class_counts[row.variant][row.label] = row.letters
        totals_expr = array(
            *(F.sum(col("sums")[label]) for label in range(train.classes))
        )
        for variant, class_totals in (
            sums_df.groupBy(VARIANT).agg(totals_expr).collect()
        ):
            feature_totals[variant] = class_totals
        return NaiveBayesModel(
            sums_df, class_counts, feature_totals, train.width, self.smoothing
        )


@dataclass(frozen=True)
class NaiveBayesModel:
    """Statistics per variant and class: feature `sums`, row counts (`letters`) and totals of all features (`masses`).

    These don't depend on `smoothing`, so it can be changed with `dataclasses.replace` without refitting.
    """

    sums: DataFrame
    letters: list[list[int]]
    masses: list[list[float]]
    width: int
    smoothing: float

    def _evidence(self, df: DataFrame) -> DataFrame:
        """Replace each vector with its sum (`mass`) and its per-class log-likelihood `gains` over unseen features."""
        num_classes = len(self.letters[0])
        smoothing = self.smoothing

        def compute_gains(
            batch: pa.RecordBatch, lookup_indices: pa.Array, sums: pa.Array
        ) -> list:
            matched = np.flatnonzero(sums.is_valid().to_numpy(zero_copy_only=False))
            log_ratios = np.zeros((num_classes, len(sums)))
            log_ratios[:, matched] = (
                np.log1p(sums.flatten().to_numpy() / smoothing)
                .reshape(len(matched), num_classes)
                .T
            )
            row_indices = get_parent_indices(lookup_indices)
            values = batch["values"].flatten().to_numpy()
            indices = lookup_indices.flatten().to_numpy().astype(np.intp)
            gains = np.zeros((batch.num_rows, num_classes))
            for label, class_log_ratios in enumerate(log_ratios):
                gains[:, label] = np.bincount(
                    row_indices, values * class_log_ratios[indices], batch.num_rows
                )
            row_totals = np.bincount(row_indices, values, batch.num_rows)
            return [
                *batch.drop_columns("values").columns,
                row_totals,
                matrix_rows(gains),
            ]

        variant_keys_sql = (
            f"transform(indices, index -> index + {VARIANT} * {self.width}L)"
        )
        join_keys = expr(
            variant_keys_sql
            if VARIANT in df.columns
            else "CAST(indices AS array<bigint>)"
        )
        keyed_df = (
            _ensure_variant_column(df).withColumn(KEYS, join_keys).drop("indices")
        )
        lookup_df = self.sums.selectExpr(
            f"term_index + {VARIANT} * {self.width}L", "sums"
        )
        new_fields = StructType.fromDDL("mass double, gains array<double>")
        return map_with_lookup(
            keyed_df,
            lookup_df,
            compute_gains,
            StructType([*keyed_df.drop(KEYS, "values").schema, *new_fields]),
        )

    def _log_terms(self) -> list[list[dict | None]]:
        """Return the log prior and unseen-feature log likelihood per variant and class, or None for absent classes."""
        return [
            [
                self._class_terms(count / sum(counts), total) if count else None
                for count, total in zip(counts, totals)
            ]
            for counts, totals in zip(self.letters, self.masses)
        ]

    def _class_terms(self, prior: float, feature_total: float) -> dict[str, float]:
        return {
            "prior": math.log(prior),
            "unseen": -math.log(feature_total / self.smoothing + max(self.width, 1)),
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each vector with its posterior probabilities (`scores`) and `prediction`."""
        passthrough_cols = df.drop("indices", "values").columns
        evidence_df = self._evidence(df)
        terms = nested_literal(
            self._log_terms(), "array<array<struct<prior: double, unseen: double>>>"
        )[col(VARIANT)]
        log_scores = zip_with(
            terms,
            "gains",
            lambda term, gain: term.prior + col("mass") * term.unseen + gain,
        )
        return (
            evidence_df.select(*passthrough_cols, log_scores.alias("logs"))
            .selectExpr("*", "array_max(logs) AS best")
            .selectExpr(
                "*", "transform(logs, score -> coalesce(exp(score - best), 0)) AS odds"
            )
            .selectExpr(
                *passthrough_cols,
                "transform(odds, part -> part / aggregate(odds, 0D, (total, more) -> total + more)) AS scores",
                f"int(array_position(transform(logs, score -> score >= best - {TIE_MARGIN}D), true)) - 1 AS prediction",
            )
        )

    def save(self, path: str) -> None:
        self.sums.write.parquet(f"{path}/sums")
        metadata = {
            name: getattr(self, name)
            for name in ("letters", "masses", "width", "smoothing")
        }
        files.write_text(
            self.sums.sparkSession, f"{path}/classes.json", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NaiveBayesModel":
        return cls(
            spark.read.parquet(f"{path}/sums"),
            **json.loads(files.read_text(spark, f"{path}/classes.json")),
        )
