"""Jobs that compute word and bigram frequencies over the raw letter text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from textlens.config import DEFAULTS, Config
from textlens.operators import frequencies, sketches
from textlens.operators.profiles import value_profile
from textlens.operators.ranking import top_n_per_group
from textlens.plans.corpus import (
    BIGRAM_FREQUENCIES,
    HIT_COUNTS,
    WORD_FREQUENCIES,
    Corpus,
)
from textlens.session import run_concurrently
from textlens.sources.dataset_folder import open_input
from textlens.sources.schemas import KEY

BIGRAMS_PER_CATEGORY = 20
# A bigram is frequent if it accounts for at least 1/N of all bigram occurrences.
BIGRAM_INVERSE_MIN_SUPPORT = 10_000


def word_frequencies(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute and save the frequency of each lowercased token."""
    return (
        Corpus(spark, data_dir, config, rebuild=[WORD_FREQUENCIES])
        .save_word_frequencies()
        .read()
    )


def bigram_frequencies(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute and save the frequency of each lowercased bigram."""
    return (
        Corpus(spark, data_dir, config, rebuild=[BIGRAM_FREQUENCIES])
        .save_bigram_frequencies()
        .read()
    )


def extreme_terms(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Return the top and bottom 10 words and the top and bottom 20 bigrams by frequency."""
    return Corpus(spark, data_dir, config).extreme_terms()


def top_bigrams_by_category(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Return the 20 most frequent bigrams per category, as candidates for phrase flags."""
    bigram_counts = frequencies.count_bigrams_by_category(
        Corpus(spark, data_dir, config).letters()
    )
    top_df = top_n_per_group(
        bigram_counts,
        ["category"],
        [desc("occurrences"), "w1", "w2"],
        BIGRAMS_PER_CATEGORY,
    )
    return top_df.select("category", "place", "w1", "w2", "occurrences", "letters")


def ngram_exploration(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Save overall and per-category frequencies, and per-letter hit counts for the most and least frequent terms."""
    corpus = Corpus(spark, data_dir, config)

    def save_hit_counts() -> DataFrame:
        letters = corpus.measured(corpus.hit_counter())
        return corpus.store.save(
            HIT_COUNTS, letters.select(*KEY, *frequencies.HIT_COUNTS)
        )

    def save_category_bigrams() -> DataFrame:
        return corpus.store.save(
            "category_bigram_frequencies",
            frequencies.count_bigrams_by_category(corpus.letters()),
        )

    return run_concurrently(spark, [save_hit_counts, save_category_bigrams])[0]


def hit_count_profile(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Count letters by category and number of hits on the most and least frequent terms."""
    corpus = Corpus(spark, data_dir, config)
    letters = corpus.measured(corpus.hit_counter())
    hit_counts = letters.unpivot(
        ["category", "file_type"], list(frequencies.HIT_COUNTS), "feature", "hits"
    )
    return value_profile(hit_counts, "feature", "hits").select(
        "feature", "category", "hits", "letters"
    )


def approx_vocabulary_size(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Estimate distinct word and bigram counts per origin, to size a vocabulary before fitting it."""
    texts = open_input(spark, data_dir).letter_files().where("body IS NOT NULL")
    return sketches.estimate_vocabulary_sizes(texts, "master_tree")


def approx_frequent_bigrams(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Find frequent bigrams without materializing the full bigram frequency table."""
    return sketches.estimate_frequent_bigrams(
        Corpus(spark, data_dir, config).bodies(), BIGRAM_INVERSE_MIN_SUPPORT
    )
