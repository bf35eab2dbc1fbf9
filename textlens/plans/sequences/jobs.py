"""Jobs that prepare the cleaned letters for sequence models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, size

from textlens.config import DEFAULTS, Config
from textlens.models import embeddings
from textlens.operators import projection, sequences
from textlens.plans.corpus import Corpus
from textlens.sources.schemas import KEY


def word_index(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Index the words of the cleaned letters by descending frequency, starting at 1. Id 0 is reserved for padding."""
    return sequences.index_words(Corpus(spark, data_dir, config).texts())


def id_sequences(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Encode each cleaned letter as word ids, then decode the ids back into words."""
    corpus = Corpus(spark, data_dir, config)
    return sequences.decode(
        corpus.save_sequences().read().drop("category"), corpus.save_word_index().read()
    )


def padded_sequences(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Left-pad with zeros or left-truncate each id sequence to a fixed length."""
    corpus = Corpus(spark, data_dir, config)
    max_len = corpus.sequence_length
    ids = col("word_ids")
    return sequences.encode(
        corpus.texts().drop("category"), sequences.index_words(corpus.texts())
    ).select(
        *KEY,
        lit(max_len).alias("max_len"),
        size(ids).alias("id_count"),
        sequences.pad(ids, max_len).alias("padded")
    )


def embedding_matrix(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Build the embedding matrix by word id, with zero vectors for padding and rare words, and report its shape."""
    corpus = Corpus(spark, data_dir, config)
    vocabulary = corpus.save_word_index().read()
    word_vectors = corpus.save_embeddings().read()
    shape_report = vocabulary.agg(
        count("*").alias("vocabulary_size"),
        (count("*") - word_vectors.count()).alias("words_without_vector"),
        (count("*") + 1).alias("matrix_rows"),
        lit(config.embedding.size).alias("matrix_columns"),
    )
    corpus.store.save("reports/embedding_matrix", shape_report)
    return embeddings.embedding_matrix(vocabulary, word_vectors, config.embedding.size)


def word_projection(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Project the word embeddings to 2D with PCA to show which words are used in similar contexts."""
    corpus = Corpus(spark, data_dir, config)
    projected_df = projection.project_array_column(
        corpus.save_embeddings().read(), "embedding"
    )
    return corpus.save_word_index().read().join(projected_df, "word_id")
