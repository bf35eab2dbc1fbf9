"""Queries that run each operator with production settings on a full table from a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from textlens.llm.domains import fit_domain_classifier
from textlens.llm.language_id import fit_language_model, identify_languages
from textlens.llm.mixing import Mixture, MixtureTargets, fit_mixture
from textlens.llm.neighbour_descent import cluster_embeddings
from textlens.llm.passages import remove_repeated_passages
from textlens.llm.permutation_index import PermutationIndex
from textlens.llm.piece_encoding import encode_pieces
from textlens.llm.sharding import assign_shards, assign_shard_slots
from textlens.llm.simhash import cluster_by_simhash
from textlens.llm.token_files import audit_token_files, write_token_files
from textlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    classify_urls,
    label_by_rules,
)
from textlens.session import checkpoint, scratch_folder

NUM_SHARDS = 24
# Bytes that each record occupies in a shard in addition to its text.
RECORD_OVERHEAD_BYTES = 8
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20
END_OF_DOCUMENT = 2
DOMAIN_EXPR = "CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 0 THEN 'low_quality' WHEN quality = 1 THEN 'clean' END"
MIXTURE_TARGETS = MixtureTargets(
    domains={"clean": 0.86, "low_quality": 0.09, "toxic": 0.05}
)
URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return true for the third of documents held out from language model training, and false for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def with_languages(docs: DataFrame) -> DataFrame:
    return identify_languages(docs, fit_language_model(docs.where(~is_held_out())))


def fit_training_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Fit sampling rates that balance sources and favour clean text, as learned from `labels` (`quality`, `toxic`)."""
    return fit_mixture(
        docs,
        fit_domain_classifier(
            docs, labels.selectExpr("doc_id", f"{DOMAIN_EXPR} AS domain")
        ),
        MIXTURE_TARGETS,
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and cluster within its label, at a cosine threshold of 0.93."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = with_languages(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard assignment if one more shard were added."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(
        assign_shard_slots(records, NUM_SHARDS, ties=("text_crc32", "size")),
        NUM_SHARDS + 1,
        name="grown_shard",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and cluster, using a maximum Hamming distance of 3."""
    return cluster_by_simhash(read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding, with recall measured against brute-force search."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = PermutationIndex.build(vectors)
    queries = vectors.where(col("vec_id") % QUERY_STRIDE == 0)
    results = checkpoint(index.search(queries, NUM_NEIGHBOURS))
    return results.withColumn(
        "audited_recall", lit(index.recall(queries, results, NUM_NEIGHBOURS))
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's piece ids and whether they decode back to the original text."""
    return encode_pieces(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and report the positions of the removed passages."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and number of copies in the training mixture."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return (
        fit_training_mixture(docs, read_table(spark, data_dir, "labels"))
        .rates(docs)
        .drop("text")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by URL rules, falling back to a tree model trained on the rule-labelled URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, URL_RULES, fit_url_model(label_by_rules(pages, URL_RULES))
    ).drop("url")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's location, length and checksum."""
    path = scratch_folder(spark)
    write_token_files(read_table(spark, data_dir, "documents"), path, END_OF_DOCUMENT)
    return audit_token_files(spark, path)
