"""A naive Bayes classifier that computes each document's domain probabilities as a column expression."""

import math
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    array_remove,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    lit,
    pmod,
    replace,
    split,
    transform,
    zip_with,
)

from textlens.functions.arrays import array_sum, evaluate_once, nested_literal
from textlens.llm.sampling import bounded_sample
from textlens.operators.bounded import collect_at_most
from textlens.session import checkpoint

MAX_DOMAINS = 32
# Pseudocount added to a word's observed and expected counts in a domain, so rare words carry little weight.
PRIOR_COUNT = 2.0


def split_words(text: Column) -> Column:
    """Split on spaces, tabs and newlines; null gives an empty array. A single-character delimiter avoids a regex."""
    normalized = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), "\n\r\t", text
    )
    return array_remove(split(coalesce(normalized, lit("")), " "), "")


def _hash_to_buckets(words: Column, num_buckets: int) -> Column:
    return array_distinct(
        transform(words, lambda word: pmod(F.hash(word), lit(num_buckets)))
    )


@dataclass(frozen=True)
class DomainClassifier:
    domains: list[str]
    log_priors: list[float]
    # Word weights (temperature-scaled log-likelihood ratios), indexed by domain and hash bucket.
    evidence: list[list[float]]

    def with_posteriors(self, docs_df: DataFrame, words: Column) -> DataFrame:
        """Add `posteriors`, with one probability per domain. Documents without words get the class priors.

        The weights are passed as a scalar subquery, because a literal would be printed in full in every plan string.
        """
        if not self.domains:
            return docs_df.withColumn("posteriors", array().cast("array<double>"))
        weights_df = docs_df.sparkSession.createDataFrame(
            pa.table({"evidence": [self.evidence]})
        )
        with_weights_df = docs_df.withColumn("_evidence", weights_df.scalar())
        return with_weights_df.withColumn(
            "posteriors", self._posteriors(words, col("_evidence"))
        ).drop("_evidence")

    def _posteriors(self, words: Column, domain_weights: Column) -> Column:
        def score_domains(buckets: Column) -> Column:
            return zip_with(
                nested_literal(self.log_priors, "array<double>"),
                domain_weights,
                lambda log_prior, weights: aggregate(
                    buckets, log_prior, lambda acc, bucket: acc + weights[bucket]
                ),
            )

        def exponentiate(scores: Column) -> Column:
            return transform(scores, lambda score: exp(score - array_max(scores)))

        def normalize(values: Column) -> Column:
            return transform(values, lambda value: value / array_sum(values))

        return evaluate_once(
            evaluate_once(
                evaluate_once(
                    _hash_to_buckets(words, len(self.evidence[0])), score_domains
                ),
                exponentiate,
            ),
            normalize,
        )


def fit_domain_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 50_000,
    num_buckets: int = 2**15,
    temperature: float = 2.0,
) -> DomainClassifier:
    """Train on the full text of the documents in a sample of `max_examples` rows of `labels_df` (`doc_id`, `domain`).

    Labels with a null or no matching document are ignored; if none remain, the classifier has no domains. Each word
    counts once per document. Naive Bayes is overconfident, so all word weights are divided by `temperature`.
    """
    sample_df = bounded_sample(
        labels_df.select("doc_id", col("domain").cast("string")).dropna().distinct(),
        max_examples,
    )
    train_df = docs_df.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    # Append a sentinel bucket that counts each document once, which gives the class priors.
    bucket_col = explode(
        array_append(
            _hash_to_buckets(split_words(col("text")), num_buckets), num_buckets
        )
    ).alias("bucket")
    counts_df = checkpoint(
        train_df.select("domain", bucket_col).groupBy("domain", "bucket").count()
    )
    doc_counts = counts_df.where(col("bucket") == num_buckets).select("domain", "count")
    doc_counts = dict(sorted(collect_at_most(doc_counts, MAX_DOMAINS, "domains")))
    bucket_counts = {domain: [0] * num_buckets for domain in doc_counts}
    for domain, bucket, count in counts_df.where(col("bucket") < num_buckets).collect():
        bucket_counts[domain][bucket] = count
    bucket_totals = [sum(column) for column in zip(*bucket_counts.values())]

    def compute_weights(counts: list[int]) -> list[float]:
        fraction = sum(counts) / max(sum(bucket_totals), 1)
        ratios = (
            (count + PRIOR_COUNT) / (fraction * total + PRIOR_COUNT)
            for count, total in zip(counts, bucket_totals)
        )
        return [round(math.log(ratio) / temperature, 3) for ratio in ratios]

    log_priors = [
        math.log(doc_count / sum(doc_counts.values()))
        for doc_count in doc_counts.values()
    ]
    return DomainClassifier(
        list(doc_counts),
        log_priors,
        [compute_weights(counts) for counts in bucket_counts.values()],
    )
