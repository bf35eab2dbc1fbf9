"""Jobs that extract feature vectors and topics from the cleaned letters."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from textlens.config import DEFAULTS, Config
from textlens.functions.arrays import array_sum
from textlens.models.topics import describe_topics
from textlens.operators import projection
from textlens.operators.vectorizers import count_cells, build_vocabulary
from textlens.plans.corpus import FLAGS_COUNT, TOPICS, VECTOR_SETS, Corpus
from textlens.session import run_concurrently
from textlens.sources.dataset_folder import open_input
from textlens.sources.schemas import KEY
from textlens.sources.store import Snapshot

TERMS_PER_TOPIC = 10


def count_vectors(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Count stemmed unigrams and bigrams with no vocabulary size limit, one row per cleaned letter and term."""
    texts = Corpus(spark, data_dir, config).texts().drop("category")
    term_counts = count_cells(
        texts, config.count, build_vocabulary(texts, config.count)
    )
    return term_counts.select(*KEY, "term", "term_index", "occurrences")


def _tfidf_cells(corpus: Corpus, vector_set: str) -> DataFrame:
    vectorizer = corpus.vectorizer(vector_set)
    return vectorizer.named_cells(vectorizer.transform(corpus.texts()), KEY, "weight")


def tfidf_words(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute L2-normalized TF-IDF for each cleaned letter over the most frequent stems."""
    return _tfidf_cells(Corpus(spark, data_dir, config), "tfidf_word")


def tfidf_ngrams(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute L2-normalized TF-IDF for each cleaned letter over the most frequent stemmed bigrams and trigrams."""
    return _tfidf_cells(Corpus(spark, data_dir, config), "tfidf_ngram")


def tfidf_chars(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute L2-normalized TF-IDF for each cleaned letter over the most frequent character bigrams and trigrams."""
    return _tfidf_cells(Corpus(spark, data_dir, config), "tfidf_char")


def scaled_count_features(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Save the count network's input: term counts of each letter's prefix, divided by their training set stddev."""
    corpus = Corpus(spark, data_dir, config, rebuild=["vectorizers/scaled_count"])
    return corpus.vectorizer("scaled_count").named_cells(
        corpus.vectors("scaled_count").rows, KEY, "scaled"
    )


def flag_count_features(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """One-hot encode the configured text flags and prepend them to each count vector.

    Test letters with a flag value unseen in training go to `quarantine/unknown_flag_values` instead.
    """
    vectors = Corpus(spark, data_dir, config).vectors(FLAGS_COUNT)
    return vectors.rows.selectExpr(
        *KEY,
        f"{vectors.width}L AS width",
        "indices",
        "CAST(values AS array<int>) AS cells",
    )


def vector_feature_extraction(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Fit and save the four vectorizers with their train and test vectors, and return summary statistics."""
    corpus = Corpus(spark, data_dir, config, rebuild=["vectorizers/"])
    corpus.save_normalized()

    def summarize(name: str) -> DataFrame:
        vectors = corpus.vectors(name)
        return vectors.rows.groupBy(lit(name).alias("vector_set"), "split").agg(
            expr("count(*) AS letters"),
            expr(f"{vectors.width}L AS width"),
            expr("sum(size(indices)) AS nonzeros"),
            expr("count_if(size(indices) = 0) AS zero_vectors"),
            F.sum(array_sum(col("values"))).alias("value_sum"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(summarize, name) for name in VECTOR_SETS]),
    )


def topic_extraction(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Fit a topic model on the training set's n-gram TF-IDF; save it and each cleaned letter's topic distribution."""
    return Corpus(spark, data_dir, config, rebuild=[TOPICS]).save_topics().read()


def topic_terms(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Return the 10 most probable n-grams for each topic."""
    corpus = Corpus(spark, data_dir, config)
    return describe_topics(
        corpus.topic_model(), corpus.vectorizer("tfidf_ngram").terms, TERMS_PER_TOPIC
    )


def letter_projection(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Project the training set's word TF-IDF vectors to 2D with PCA to show how well the categories separate."""
    corpus = Corpus(spark, data_dir, config)

    def build(snapshot: Snapshot) -> None:
        vectors = corpus.vectors("tfidf_word")
        principal_axes = projection.fit_principal_axes(
            vectors.split("train"), vectors.width, 2
        )
        snapshot.write(
            projection.project_to_2d(vectors.split("train"), principal_axes).drop(
                "split"
            )
        )

    return corpus.stages.ensure(
        "letter_projection", [corpus.save_vectors("tfidf_word")], build
    ).read()


def embedding_projection(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Project the labelled vectors in the `embeddings` table to 2D with PCA."""
    return projection.project_array_column(
        open_input(spark, data_dir).table("embeddings"), "embedding"
    )
