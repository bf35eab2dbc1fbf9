"""Pipeline from raw documents to the piece IDs of a deduplicated training mixture. Part of `textlens.llm`.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All stages except the last
preserve their input columns. Every stage supports empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from textlens.llm.passages import remove_repeated_passages
from textlens.llm.piece_encoding import encode_pieces
from textlens.llm.queries import read_table, fit_training_mixture, with_languages
from textlens.llm.simhash import drop_near_duplicates
from textlens.session import scratch_folder

MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has a language score below `MIN_LANGUAGE_SCORE`.

    The model is trained on the `lang` column, which may contain nulls. Without training examples, all rows are dropped.
    """
    scored = with_languages(
        docs.select("doc_id", "text", "lang", struct("*").alias("row"))
    )
    return scored.where(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest ID per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in earlier documents, recompute `n_chars`, and drop documents that become blank."""
    cleaned = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))
    )
    has_removals = col("removed_words") > 0
    n_chars = when(has_removals, length("text")).otherwise(col("rest.n_chars"))
    filtered = cleaned.where(~has_removals | col("text").rlike(r"\S"))
    updated_columns = {"text": col("text"), "n_chars": n_chars}
    return filtered.select(
        *(
            updated_columns.get(name, col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source and domain weights. Documents with no words are dropped."""
    return fit_training_mixture(docs, read_table(spark, sf_dir, "labels")).resample(
        docs
    )


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into piece IDs, with a round-trip decoding check."""
    return encode_pieces(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentence_pieces", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark)
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
