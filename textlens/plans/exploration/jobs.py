"""Jobs that describe how categories, origins and features are distributed."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from textlens.config import DEFAULTS, Config
from textlens.operators import distributions, profiles
from textlens.operators.archive import ArchivedFeature
from textlens.operators.features import PHRASE_FLAGS, RAW_FEATURES, add_features
from textlens.operators.profiles import ColumnPair
from textlens.operators.ranking import top_n_per_group
from textlens.plans.corpus import Corpus
from textlens.session import checkpoint
from textlens.sources.dataset_folder import open_input
from textlens.sources.schemas import KEY

SIZE_FEATURES = ["letter_length", "word_count", "word_density"]
TEXT_FLAGS = [
    "enumeration_presence",
    "sec_header_presence",
    "response_presence",
    "cl_sentence_presence",
]
LENGTH_LIMITS = [35_000, 40_000]
COARSE_BINS, FINE_BINS = 100, 1000
CURVE_POINTS = 100
PERCENTS = [25, 50, 75, 95, 99]
PERCENTILE_ACCURACY = 10_000
EXAMPLES_PER_CATEGORY = 5
COLUMN_PAIRS = (
    ColumnPair("master_tree", "file_type", zero_fill=True),
    ColumnPair(
        ArchivedFeature("hand_signed", "v2", "boolean"), "category", zero_fill=True
    ),
    ColumnPair("response_presence", ArchivedFeature("page_count", "v2", "int")),
)


def category_distribution(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Count listing rows per category to show class imbalance."""
    return profiles.category_shares(open_input(spark, data_dir).listings())


def file_type_profile(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute the category distribution of listing rows for each file type."""
    return profiles.category_profile(
        open_input(spark, data_dir).listings(), ["file_type"]
    )


def split_category_coverage(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Find categories that appear in only one split and so can't be used for both training and testing."""
    return profiles.split_coverage(open_input(spark, data_dir).listings())


def category_examples(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Select the first five ids per category, train before test, for manual review."""
    ids = (
        open_input(spark, data_dir)
        .listings()
        .where("category IS NOT NULL")
        .select("category", *KEY)
        .distinct()
    )
    return top_n_per_group(
        ids, ["category"], [desc("split"), "pk_id"], EXAMPLES_PER_CATEGORY
    ).select("category", "place", *KEY)


def origin_profile(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute each origin's category distribution, with the exact median letter length per category."""
    letters = (
        Corpus(spark, data_dir, config)
        .features("letter_length")
        .where("file_type IS NOT NULL")
    )
    counts = distributions.value_counts(
        letters, ["letter_length"], ["master_tree", "category"]
    )
    profile = profiles.with_percentage(
        distributions.compute_exact_quantiles(counts, {"median_length": 0.5}),
        ["master_tree"],
    )
    return profile.select(
        "master_tree", "category", "letters", "percentage", "median_length"
    )


def column_profile(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULTS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the category distribution of letters grouped by the given listing fields or features."""
    names = list(columns or config.profile_columns)
    return profiles.category_profile(
        Corpus(spark, data_dir, config).features(*names), names
    )


def column_pair_profile(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULTS,
    pairs: Sequence[ColumnPair] = COLUMN_PAIRS,
) -> DataFrame:
    """Cross-tabulate letters for each given pair of listing fields or saved features.

    The result is saved as `reports/column_pair_profile`.
    """
    corpus = Corpus(spark, data_dir, config)
    corpus.save_raw_features()
    letters = corpus.features(
        *dict.fromkeys(column for pair in pairs for column in (pair.filter, pair.group))
    )
    return corpus.store.save(
        "reports/column_pair_profile", profiles.pair_profile(letters, pairs)
    )


def enumeration_count_profile(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Count letters by category and numbered paragraph count."""
    return profiles.value_profile(
        Corpus(spark, data_dir, config).features("enumeration_count"),
        "enumeration_count",
    )


def repeated_enumeration_profile(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute the category distribution of letters that repeat a paragraph number."""
    letters = Corpus(spark, data_dir, config).features(
        "enumeration_presence", "enumeration_repeated"
    )
    return profiles.repeated_enumerations(letters)


def phrase_share_by_category(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute each phrase flag's coverage per category to show how well it discriminates between categories."""
    flagged = Corpus(spark, data_dir, config).measured(
        partial(add_features, features=PHRASE_FLAGS)
    )
    return profiles.flag_shares(flagged, list(PHRASE_FLAGS))


def outlier_report(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Report how many letters each candidate length limit would exclude, and from which categories."""
    return profiles.length_outliers(
        Corpus(spark, data_dir, config).features("letter_length"), LENGTH_LIMITS
    )


def feature_summary(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute the count, mean, spread and exact quartiles of each numeric feature."""
    names = [*SIZE_FEATURES, "enumeration_count"]
    return distributions.summary(
        Corpus(spark, data_dir, config).features(*names), names
    )


def _length_histograms(letters: DataFrame) -> DataFrame:
    counts = distributions.value_counts(letters, ["letter_length"], [])
    histograms = [
        distributions.compute_histogram(counts, bins).withColumn("bins", lit(bins))
        for bins in (COARSE_BINS, FINE_BINS)
    ]
    return reduce(DataFrame.union, histograms).select(
        "bins", "bin", "bin_start", "letters", "density"
    )


def _size_counts(letters: DataFrame, group_cols: list[str]) -> DataFrame:
    return distributions.value_counts(letters, SIZE_FEATURES, group_cols)


def length_histogram(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute coarse and fine length histograms over all letters."""
    return _length_histograms(Corpus(spark, data_dir, config).features("letter_length"))


def category_histograms(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute histograms of length, word count and word density per category."""
    letters = Corpus(spark, data_dir, config).features(*SIZE_FEATURES)
    return distributions.compute_histogram(
        _size_counts(letters, ["category"]), COARSE_BINS
    )


def feature_density_curves(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Estimate smooth density curves of length, word count and word density per category."""
    letters = Corpus(spark, data_dir, config).features(*SIZE_FEATURES)
    return distributions.estimate_density_curves(
        _size_counts(letters, ["category"]), CURVE_POINTS
    )


def corpus_density_curves(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Estimate density curves of the size features over all letters, as a baseline for the per-category curves."""
    letters = Corpus(spark, data_dir, config).features(*SIZE_FEATURES)
    return distributions.estimate_density_curves(
        _size_counts(letters, []), CURVE_POINTS
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Estimate percentiles of length and word count per category, to help choose outlier and padding limits."""
    names = ["letter_length", "word_count"]
    letters = Corpus(spark, data_dir, config).features(*names)
    return distributions.compute_approx_percentiles(
        letters, names, PERCENTS, PERCENTILE_ACCURACY
    )


def exploration_report(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Write the exploration tables to `reports/` and return the category distribution for each text flag."""
    corpus = Corpus(spark, data_dir, config)
    corpus.save_raw_features()
    listings = corpus.input.listings()
    letters = checkpoint(corpus.features(*RAW_FEATURES))
    reports = corpus.save_reports(
        flag_profile=lambda: profiles.flag_profile(letters, TEXT_FLAGS),
        length_histogram=lambda: _length_histograms(letters),
        category_histograms=lambda: distributions.compute_histogram(
            _size_counts(letters, ["category"]), COARSE_BINS
        ),
        category_distribution=lambda: profiles.category_shares(listings),
        file_type_profile=lambda: profiles.category_profile(listings, ["file_type"]),
        length_outliers=lambda: profiles.length_outliers(letters, LENGTH_LIMITS),
        enumeration_count_profile=lambda: profiles.value_profile(
            letters, "enumeration_count"
        ),
        repeated_enumeration_profile=lambda: profiles.repeated_enumerations(letters),
    )
    return reports["flag_profile"]
