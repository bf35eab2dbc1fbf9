"""Jobs that build and validate the letter table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from textlens.config import DEFAULTS, Config
from textlens.operators.bounded import collect_category_names
from textlens.operators.labels import LabelEncoder, in_validation
from textlens.operators.letters import find_data_quality_issues
from textlens.plans.corpus import CLEANED, LETTERS, Corpus
from textlens.sources.dataset_folder import DatasetFolder, open_input
from textlens.sources.schemas import KEY


def load_letters(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Save and return the letters: listed ids with a readable text and no conflicting listing rows.

    The table is partitioned by split. Rejected listing rows are written to `quarantine/listing_rows` with a reason.
    """
    corpus = Corpus(spark, data_dir, config, rebuild=[LETTERS])
    corpus.save_letters()
    return corpus.letters()


def ingest_dataset_folder(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Ingest a folder of CSV listings and text files into the letter table, so later jobs don't reread the files.

    Unparseable listing rows are written to `quarantine/malformed_rows`. Otherwise this behaves like `load_letters`.
    """
    if not isinstance(open_input(spark, data_dir), DatasetFolder):
        raise FileNotFoundError(f"{data_dir} holds no train_set.csv")
    return load_letters(spark, data_dir, config)


def validate_dataset(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Report duplicate, conflicting and unlabelled listing rows, shared ids, and missing, unlisted or empty files."""
    corpus = Corpus(spark, data_dir, config)
    issues = find_data_quality_issues(
        corpus.input.listings(), corpus.input.letter_files()
    )
    return corpus.store.save("reports/dataset_faults", issues)


def clean_letters(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Save a CSV of the labelled letters under the length limit whose category appears in the train split."""
    return Corpus(spark, data_dir, config, rebuild=[CLEANED]).save_cleaned().read()


def label_encoding(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Encode each cleaned letter's category as a label index and a one-hot vector, both based on the train split."""
    cleaned = Corpus(spark, data_dir, config).cleaned
    encoder = LabelEncoder(collect_category_names(cleaned))
    encoded = cleaned.select(
        *KEY, "category", encoder.code(col("category")).alias("label")
    )
    return encoded.withColumn("one_hot", encoder.one_hot(col("label")))


def validation_holdout(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Assign each cleaned train letter to the networks' fit subset or the validation holdout (the last 20%)."""
    train_letters = Corpus(spark, data_dir, config).cleaned.where("split = 'train'")
    subset = when(in_validation(train_letters), "validation").otherwise("fit")
    return train_letters.select("pk_id", "category", subset.alias("subset"))
