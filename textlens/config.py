"""Job configuration: output locations and runtime parameters."""

from dataclasses import dataclass

from textlens.models.classifiers import (
    BoostedTrees,
    Logistic,
    Perceptron,
    RandomForest,
    SupportVector,
)
from textlens.models.embeddings import WordEmbedding
from textlens.models.naive_bayes import NaiveBayes
from textlens.models.networks import RecurrentNetwork, SelfNormalizingNetwork
from textlens.models.topics import TopicModel
from textlens.operators.vectorizers import Analyzer, VectorizerSetting


@dataclass(frozen=True)
class StreamConfig:
    """Settings for streaming ingestion of incoming letters."""

    # Landing directory for incoming Parquet files. Defaults to the input's letter_arrivals table.
    folder: str | None = None
    files_per_batch: int = 1000
    # Trigger interval, such as "1 minute". If unset, the job stops after processing all available files.
    interval: str | None = None
    # Fixed when a stream first starts. Defaults to the session's number of shuffle partitions.
    state_partitions: int | None = None


@dataclass(frozen=True)
class Config:
    # If unset, each job gets a new, isolated store in the cluster's checkpoint directory.
    store_root: str | None = None
    store_version: str = "v3"
    # Store version written by the refresh that follows an upsert.
    next_version: str = "v4"
    # Maximum number of retries for a failed stage.
    retries: int = 1

    language: str = "english"
    # Letters with at least this many characters are excluded from training.
    max_length: int = 35_000
    # Tokenization and n-gram settings for each vector set.
    count: Analyzer = Analyzer(sizes=(1, 2))
    tfidf_word: Analyzer = Analyzer(sizes=(1,))
    tfidf_ngram: Analyzer = Analyzer(sizes=(2, 3))
    tfidf_char: Analyzer = Analyzer(sizes=(2, 3), characters=True)
    scaled_count: Analyzer = Analyzer(sizes=(1, 2), pattern=r"\w{2,}", opening=15_000)
    # Additional vector sets, used as candidates by vectorizer_settings_search.
    vectorizer_settings: tuple[VectorizerSetting, ...] = (
        VectorizerSetting("words", Analyzer(max_terms=50_000)),
        VectorizerSetting(
            "alphabetic",
            Analyzer(sizes=(1, 2, 3), pattern="[A-Za-z]{2,}", max_terms=20_000),
        ),
        VectorizerSetting(
            "characters", Analyzer(sizes=(3, 4), characters=True, max_terms=50_000)
        ),
        VectorizerSetting(
            "piece_counts", Analyzer(sizes=(1, 2), pattern="[^ ]+"), weighted=False
        ),
    )
    # Vocabulary size when an analyzer does not set max_terms. Raw count vector sets are unbounded in that case.
    vocabulary_size: int = 5_000
    # Whether to include test texts when fitting vocabularies and IDF. Test labels are never used for fitting.
    fit_on_test_texts: bool = True
    # Features prepended to the counts in the flags_count vector set. Accepts built-in features, stored features and
    # features from another store version, such as "v2:hand_signed".
    model_flags: tuple[str, ...] = (
        "sec_header_presence",
        "response_presence",
        "enumeration_presence",
        "enumeration_repeated",
    )
    # Columns that column_profile breaks down by category. Names use the same format as model_flags.
    profile_columns: tuple[str, ...] = ("file_type", "sec_header_presence")
    # Estimator (one of the fields below) and vector set used by prediction_sensitivity and score_arrivals.
    chosen_model: str = "naive_bayes"
    chosen_vectors: str = "tfidf_word"

    topics: TopicModel = TopicModel()
    embedding: WordEmbedding = WordEmbedding()
    naive_bayes: NaiveBayes = NaiveBayes()
    random_forest: RandomForest = RandomForest()
    boosted_trees: BoostedTrees = BoostedTrees()
    support_vector: SupportVector = SupportVector()
    topic_network: Perceptron = Perceptron()
    embedding_network: Perceptron = Perceptron(hidden=(32,))
    count_network: SelfNormalizingNetwork = SelfNormalizingNetwork()
    recurrent_network: RecurrentNetwork = RecurrentNetwork()
    stacking: Logistic = Logistic()

    feed: StreamConfig = StreamConfig()


DEFAULTS = Config()
