"""Jobs that compute, save and load per-letter features."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from textlens.config import DEFAULTS, Config
from textlens.functions.text import word_density
from textlens.functions.tokens import tokenize
from textlens.operators.archive import (
    ArchivedFeature,
    attach_archived_features,
    compute_archive_coverage,
)
from textlens.operators.features import (
    LAYOUT_FEATURES,
    PHRASE_FLAGS,
    RAW_FEATURES,
    Features,
    add_features,
    match_phrase_lists,
)
from textlens.operators.letters import filter_readable_texts
from textlens.operators.normalization import build_stem_table
from textlens.plans.corpus import NORMALIZED_TEXT, RAW, Corpus
from textlens.session import checkpoint, run_concurrently
from textlens.sources.dataset_folder import open_input
from textlens.sources.schemas import KEY
from textlens.sources.store import FEATURES, quoted

FILE_FEATURES = "file_features"
# Source document metadata. Each feature is pinned to its trusted archive version.
DOCUMENT_FACTS = [
    ArchivedFeature("page_count", "v2", "int"),
    ArchivedFeature("scan_quality", "v1", "double"),
    ArchivedFeature("hand_signed", "v2", "boolean"),
]


def raw_feature_extraction(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute and save each letter's length, word, enumeration and phrase features in a single scan of the texts."""
    return Corpus(spark, data_dir, config, rebuild=[RAW]).save_raw_features().read()


def normalize_text(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Save each letter as lowercase ASCII stems without stop words, the input format for vectorizers and models."""
    return (
        Corpus(spark, data_dir, config, rebuild=[NORMALIZED_TEXT])
        .save_normalized()
        .read()
    )


def tokenize_letters(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Tokenize every file, including unlisted ones, into words, contractions and punctuation."""
    tokens = (
        open_input(spark, data_dir)
        .letter_files()
        .select(*KEY, tokenize(col("body")).alias("tokens"))
    )
    return tokens.withColumn("token_count", array_size("tokens"))


def stem_dictionary(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """List the word forms that normalize to each stem."""
    corpus = Corpus(spark, data_dir, config)
    return build_stem_table(corpus.bodies(), corpus.stop_words)


def phrase_flags(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Flag phrases and phrase combinations that are typical of individual categories."""
    flagged = Corpus(spark, data_dir, config).measured(
        partial(add_features, features=PHRASE_FLAGS)
    )
    return flagged.select(*KEY, *PHRASE_FLAGS)


def custom_phrase_features(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Match the phrase lists in the `flag_phrases` table against every readable file."""
    tables = open_input(spark, data_dir)
    return match_phrase_lists(
        filter_readable_texts(tables.letter_files()), tables.phrase_lists()
    )


def save_as_text(corpus: Corpus, features: Features, area: str) -> DataFrame:
    """Compute features for every readable file in one pass and save each as a separate string-typed output."""
    values = add_features(
        filter_readable_texts(corpus.input.letter_files()).select(*KEY, "body"),
        features,
    )
    string_values = checkpoint(
        values.select(*KEY, *(col(quoted(name)).cast("string") for name in features))
    )

    def save_feature(name: str) -> None:
        corpus.store.save_features(
            f"text-{name}", string_values.select(*KEY, quoted(name)), area
        )

    run_concurrently(corpus.spark, [partial(save_feature, name) for name in features])
    return string_values


def user_defined_features(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULTS,
    features: Features = LAYOUT_FEATURES,
) -> DataFrame:
    """Save user-defined `features` as strings for every readable file and return one row per file and feature."""
    saved_features = save_as_text(Corpus(spark, data_dir, config), features, FEATURES)
    return saved_features.unpivot(KEY, None, "feature", "feature_value")


def word_density_from_store(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Save every readable file's length and word count, then derive and save word density from the stored values.

    All three are written to `file_features`, separate from the typed letter features with the same names.
    """
    corpus = Corpus(spark, data_dir, config)
    names = ["letter_length", "word_count"]
    save_as_text(corpus, {name: RAW_FEATURES[name] for name in names}, FILE_FEATURES)
    saved_features = corpus.store.load_features(*names, area=FILE_FEATURES)
    sizes = saved_features.withColumns({name: col(name).cast("int") for name in names})
    sizes_with_density = sizes.withColumn(
        "word_density", word_density(*map(col, names))
    )
    corpus.store.save_features(
        "word_density", sizes_with_density.drop(*names), FILE_FEATURES
    )
    return sizes_with_density


def attach_stored_features(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Join archived document metadata to every listed id as typed columns and count malformed values."""
    tables = open_input(spark, data_dir)
    return attach_archived_features(
        tables.listings().select(KEY).distinct(),
        tables.table("stored_features"),
        DOCUMENT_FACTS,
    )


def feature_store_coverage(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Report whether each archived feature covers exactly the listed ids."""
    tables = open_input(spark, data_dir)
    return compute_archive_coverage(
        tables.listings().select(KEY).distinct(), tables.table("stored_features")
    )
