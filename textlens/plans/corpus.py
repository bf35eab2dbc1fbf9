"""The letters in one input folder and the pipeline stages derived from them, built on demand."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cache, cached_property, partial

from pyspark.ml.clustering import LocalLDAModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from textlens.config import DEFAULTS, Config
from textlens.models.topics import infer_topic_distributions
from textlens.models.training import TrainingSet
from textlens.operators import frequencies, sequences, vectorizers
from textlens.operators.archive import ArchivedFeature
from textlens.operators.bounded import collect_category_names
from textlens.operators.features import (
    PHRASE_FLAGS,
    RAW_FEATURES,
    add_features,
    attach_features,
    check_one_value_per_letter,
)
from textlens.operators.labels import LabelEncoder, in_validation
from textlens.operators.letters import (
    get_valid_listings,
    clean,
    drop_untrained_categories,
    filter_listed_texts,
    filter_readable_texts,
    find_rejected_listings,
    join_valid_listings,
)
from textlens.operators.merging import find_changed_keys
from textlens.operators.normalization import NORMALIZED, normalizer
from textlens.operators.vectorizers import Analyzer, TermWeights, VectorSet
from textlens.plans.stages import Stages, open_store
from textlens.session import checkpoint, run_concurrently, use_small_batches
from textlens.sources import files
from textlens.sources.dataset_folder import DatasetFolder, open_input
from textlens.sources.schemas import LETTER_GROUP_KEY, KEY, LISTING_FIELDS
from textlens.sources.store import FeatureStore, Snapshot, quoted

LETTERS = "letters"
RAW = "features/raw"
NORMALIZED_TEXT = "features/text_normalized"
HIT_COUNTS = "features/hit_counts"
TOPICS = "features/topics"
CLEANED = "cleaned_letters"
WORD_FREQUENCIES = "word_frequencies"
BIGRAM_FREQUENCIES = "bigram_frequencies"

VECTOR_SETS = ["count", "tfidf_word", "tfidf_ngram", "tfidf_char"]
FLAGS_COUNT = "flags_count"
EXTREME_WORDS, EXTREME_BIGRAMS = 10, 20
BUILT_IN_FEATURES = {**RAW_FEATURES, **PHRASE_FLAGS}


def _filter_stored_features(
    features: Sequence[str | ArchivedFeature],
) -> list[str | ArchivedFeature]:
    return [
        name for name in features if name not in (*BUILT_IN_FEATURES, *LISTING_FIELDS)
    ]


class Corpus:
    """The `save_*` methods write an output to the store if it is missing and return its snapshot.

    The other methods return data, reusing stored outputs or otherwise using the cheapest plan from the input.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        config: Config = DEFAULTS,
        rebuild: Sequence[str] = (),
        store: FeatureStore | None = None,
    ):
        use_small_batches(spark)
        self.spark, self.config = spark, config
        self.input = open_input(spark, data_dir)
        self.store = store or open_store(spark, config)
        self.stages = Stages(self.store, config.retries, rebuild)
        self._own_sets = {
            setting.vector_set: setting for setting in config.vectorizer_settings
        }
        self._load_vectorizer = cache(TermWeights.load)

    def at(self, version: str) -> "Corpus":
        """Return a corpus for the same input, backed by another version of the same store."""
        config = replace(self.config, store_version=version)
        return Corpus(
            self.spark, self.input.folder, config, store=self.store.at(version)
        )

    def save_reports(self, **reports: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build and save report tables concurrently."""

        def save_report(name: str) -> DataFrame:
            return self.store.save(f"reports/{name}", reports[name]())

        return dict(
            zip(
                reports,
                run_concurrently(
                    self.spark, [partial(save_report, name) for name in reports]
                ),
            )
        )

    # Letters

    def _listed_texts(self) -> DataFrame:
        return filter_readable_texts(self.input.files_of(self.input.listings()))

    def _loaded_letters(self) -> DataFrame:
        if isinstance(self.input, DatasetFolder):
            letters = filter_readable_texts(
                self.input.with_files(get_valid_listings(self.input.listings()))
            )
        else:
            letters = join_valid_listings(self._listed_texts(), self.input.listings())
        return letters.select(*KEY, *LISTING_FIELDS, "modified_at", "body")

    @cached_property
    def _input_state(self) -> str:
        """The input fingerprint, so a persistent store detects changes. A single-job store only needs the path."""
        return self.input.fingerprint() if self.config.store_root else self.input.folder

    def _saved_letters(self) -> Snapshot | None:
        if snapshot := self.stages.find(LETTERS, [self._input_state]):
            return snapshot
        stale_snapshot = (
            None
            if LETTERS.startswith(self.stages.rebuild)
            else self.store.latest(LETTERS)
        )
        if stale_snapshot and stale_snapshot.notes.get("revised"):
            raise ValueError(
                f"the input has changed since arrivals were merged into store version {self.store.version}; "
                "run load_letters to start again without those merges, or take a new version"
            )
        return None

    @property
    def origin(self) -> Snapshot | str:
        """The source of the letters: the saved letter table, including merges, or else the current input state."""
        return self._saved_letters() or self._input_state

    def save_letters(self) -> Snapshot:
        def build(snapshot: Snapshot) -> None:
            self.input.check_schemas()
            merge_defaults = {
                "arrival_id": lit(None).cast("bigint"),
                "outcome": lit("kept"),
            }
            snapshot.write(
                self._loaded_letters().withColumns(merge_defaults),
                partition_by=["split"],
            )
            rejected = find_rejected_listings(
                self.input.listings(), snapshot.read(), self.input.files_of
            )
            self.store.save("quarantine/listing_rows", rejected)
            if isinstance(self.input, DatasetFolder):
                self.store.save(
                    "quarantine/malformed_rows", self.input.malformed_rows()
                )

        return self._saved_letters() or self.stages.ensure(
            LETTERS, [self._input_state], build
        )

    def letters(self) -> DataFrame:
        snapshot = self._saved_letters()
        return (snapshot.read() if snapshot else self._loaded_letters()).select(
            *KEY, *LISTING_FIELDS, "body"
        )

    def bodies(self) -> DataFrame:
        """Return letter keys and bodies. Omitting the listing fields avoids shuffling the bodies."""
        if self._saved_letters() or isinstance(self.input, DatasetFolder):
            return self.save_letters().read().select(*KEY, "body")
        return filter_readable_texts(
            filter_listed_texts(
                self.input.letter_files().select(*KEY, "body"), self.input.listings()
            )
        )

    def measured(self, add_columns: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the letters with `body` replaced by derived columns. Bodies are dropped before any join."""
        if self._saved_letters():
            return add_columns(self.letters()).drop("body")
        texts = self._listed_texts().select(*KEY, "body")
        return join_valid_listings(
            add_columns(texts).drop("body"), self.input.listings()
        )

    # Scalar features

    def save_raw_features(self) -> Snapshot:
        def build(snapshot: Snapshot) -> None:
            letters = checkpoint(
                self.measured(add_features).select(*KEY, *RAW_FEATURES)
            )
            _, letter_count = run_concurrently(
                self.spark, [partial(snapshot.write, letters), letters.count]
            )
            check_one_value_per_letter(snapshot.read(), letter_count)

        return self.stages.ensure(RAW, [self.origin], build)

    def _archived_feature(self, feature: ArchivedFeature) -> tuple[DataFrame, int]:
        fingerprint = files.fingerprint(
            self.spark, [self.input.path("stored_features")]
        )
        return feature.values(self.input.table("stored_features")), fingerprint

    def _saved_feature(
        self, name: str | ArchivedFeature
    ) -> tuple[DataFrame, Snapshot | int]:
        """Return a saved feature's values and their source snapshot or archive fingerprint."""
        if isinstance(name, ArchivedFeature):
            return self._archived_feature(name)
        version, _, feature = name.rpartition(":")
        store = self.store.at(version or self.store.version)
        if snapshot := store.holder_of(feature):
            return (
                snapshot.read().select(*KEY, col(quoted(feature)).alias(name)),
                snapshot,
            )
        if files.exists(self.spark, self.input.path("stored_features")):
            values, fingerprint = self._archived_feature(
                ArchivedFeature(feature, version, "string")
            )
            if not values.isEmpty():
                return values, fingerprint
        raise LookupError(f"store version {store.version} lacks the feature {feature}")

    def features(self, *names: str | ArchivedFeature) -> DataFrame:
        """Return letter keys and listing fields with the requested features.

        A name can be a listing field, a raw feature, a phrase flag, any feature in this store version, or
        `version:feature` for a feature in another version or the archive. An ArchivedFeature is read only from the
        archive, with its declared type, and may be absent there. Letters without a saved value get null.
        """
        letters = self._computed_features(
            *(name for name in names if name in BUILT_IN_FEATURES)
        )
        saved_features = [
            self._saved_feature(name)[0] for name in _filter_stored_features(names)
        ]
        return attach_features(letters, *saved_features) if saved_features else letters

    def _computed_features(self, *names: str) -> DataFrame:
        snapshot = self.stages.find(RAW, [self.origin])
        if snapshot is None or not set(names) <= set(RAW_FEATURES):
            return self.measured(
                partial(
                    add_features,
                    features={name: BUILT_IN_FEATURES[name] for name in names},
                )
            )
        features = snapshot.read().select(*KEY, *names)
        if self._saved_letters():
            return attach_features(self.letters().drop("body"), features)
        return join_valid_listings(features, self.input.listings())

    @cached_property
    def cleaned(self) -> DataFrame:
        """The letters eligible for training and testing, with their `letter_length`."""
        return clean(
            checkpoint(self.features("letter_length").drop("master_tree")),
            self.config.max_length,
        )

    def save_cleaned(self) -> Snapshot:
        def build(snapshot: Snapshot) -> None:
            snapshot.write_csv(
                self.cleaned.select("pk_id", "split", "category", "file_type")
            )

        return self.stages.ensure(CLEANED, [self.origin, self.config.max_length], build)

    # Word and bigram frequencies

    def _save_table(self, name: str, build_table: Callable[[], DataFrame]) -> Snapshot:
        return self.stages.ensure(
            name, [self.origin], lambda snapshot: snapshot.write(build_table())
        )

    def save_word_frequencies(self) -> Snapshot:
        return self._save_table(
            WORD_FREQUENCIES, lambda: frequencies.count_words(self.bodies())
        )

    def save_bigram_frequencies(self) -> Snapshot:
        return self._save_table(
            BIGRAM_FREQUENCIES, lambda: frequencies.count_bigrams(self.bodies())
        )

    def extreme_terms(self) -> DataFrame:
        """Return the most and least frequent terms. If both frequency tables are missing, build them in one pass."""
        builders = {
            WORD_FREQUENCIES: frequencies.words_of,
            BIGRAM_FREQUENCIES: frequencies.bigrams_of,
        }
        if not any(self.stages.find(name, [self.origin]) for name in builders):
            pair_counts = checkpoint(frequencies.count_pairs(self.bodies()))
            tasks = [
                partial(self._save_table, name, partial(build, pair_counts))
                for name, build in builders.items()
            ]
            run_concurrently(self.spark, tasks)
        words = self.save_word_frequencies().read()
        bigrams = self.save_bigram_frequencies().read()
        return frequencies.select_top_and_bottom_terms(
            words, bigrams, EXTREME_WORDS, EXTREME_BIGRAMS
        )

    def hit_counter(self) -> Callable[[DataFrame], DataFrame]:
        """Return a transform for `measured` that adds the four hit count columns."""
        return partial(frequencies.add_hit_counts, extreme_terms=self.extreme_terms())

    # Normalized texts

    @cached_property
    def stop_words(self) -> list[str]:
        return self.input.stop_words(self.config.language)

    def normalize(self, texts: DataFrame) -> DataFrame:
        return normalizer(self.stop_words).transform(texts)

    def _normalization_basis(self) -> list:
        return [self.origin, hashlib.sha256(repr(self.stop_words).encode()).hexdigest()]

    def save_normalized(self) -> Snapshot:
        def build(snapshot: Snapshot) -> None:
            snapshot.write(self.measured(self.normalize).select(*KEY, NORMALIZED))

        return self.stages.ensure(NORMALIZED_TEXT, self._normalization_basis(), build)

    def save_normalized_after(self, previous: "Corpus") -> Snapshot:
        """Save normalized texts incrementally after a merge, reprocessing only letters that differ from `previous`."""

        def build(snapshot: Snapshot) -> None:
            letters = self.save_letters().read()
            changed_keys = find_changed_keys(previous.save_letters().read(), letters)
            updated_texts = self.normalize(changed_keys.holders(letters)).select(
                *KEY, NORMALIZED
            )
            snapshot.write(
                updated_texts.unionByName(
                    changed_keys.others(previous.save_normalized().read())
                )
            )

        return self.stages.ensure(NORMALIZED_TEXT, self._normalization_basis(), build)

    def _save_texts(self) -> Snapshot:
        dependencies = self._normalization_basis()
        normalized_snapshot = self.stages.find(NORMALIZED_TEXT, dependencies)

        def normalize_short_texts(texts: DataFrame) -> DataFrame:
            texts_with_length = texts.withColumn("letter_length", length("body"))
            return self.normalize(
                texts_with_length.where(col("letter_length") < self.config.max_length)
            )

        def build(snapshot: Snapshot) -> None:
            if normalized_snapshot:
                texts = normalized_snapshot.read().join(self.cleaned, LETTER_GROUP_KEY)
            else:
                texts = self.measured(normalize_short_texts).where(
                    "category IS NOT NULL"
                )
            snapshot.write(texts.select(*KEY, "category", "letter_length", NORMALIZED))

        return self.stages.ensure(
            "model_texts",
            [*dependencies, normalized_snapshot, self.config.max_length],
            build,
        )

    @cached_property
    def _cleaned_texts(self) -> DataFrame:
        return drop_untrained_categories(self._save_texts().read())

    def texts(self, column: str = NORMALIZED) -> DataFrame:
        """Return the cleaned letters' keys and categories with either their normalized text or `letter_length`."""
        return self._cleaned_texts.select(*KEY, "category", column)

    @cached_property
    def labels(self) -> LabelEncoder:
        return LabelEncoder(collect_category_names(self.texts()))

    @cached_property
    def in_validation(self) -> Column:
        return in_validation(self.texts().where("split = 'train'"))

    # Vectors

    def holds_counts(self, name: str) -> bool:
        """Return whether a vector set holds raw counts, in which case its vocabulary is a table of unbounded size."""
        return (
            not self._own_sets[name].weighted
            if name in self._own_sets
            else name == "count"
        )

    def analyzer(self, name: str) -> Analyzer:
        """Return the analyzer for one of VECTOR_SETS, a user-defined set, or 'scaled_count' (fitted on train only)."""
        analyzer = (
            self._own_sets[name].analyzer
            if name in self._own_sets
            else getattr(self.config, name)
        )
        if name == "scaled_count":
            analyzer = replace(
                analyzer, stop_words=(*analyzer.stop_words, *self.stop_words)
            )
        if not self.holds_counts(name) and analyzer.max_terms is None:
            analyzer = replace(analyzer, max_terms=self.config.vocabulary_size)
        return analyzer

    def _fit_vectorizer(self, name: str, snapshot: Snapshot) -> None:
        analyzer = self.analyzer(name)
        train_texts = self.texts().where("split = 'train'")
        texts = self.texts() if self.config.fit_on_test_texts else train_texts
        if self.holds_counts(name):
            snapshot.write(vectorizers.build_vocabulary(texts, analyzer))
            snapshot.notes["width"] = snapshot.read().count()
            return
        if name == "scaled_count":
            model = vectorizers.fit_scaled_counts(
                train_texts, analyzer, analyzer.max_terms
            )
        else:
            model = vectorizers.fit_tfidf(texts, analyzer, analyzer.max_terms)
        model.save(snapshot.part("model"))
        snapshot.notes["width"] = model.width

    def save_vectorizer(self, name: str) -> Snapshot:
        dependencies = [
            self._save_texts(),
            self.analyzer(name),
            self.config.fit_on_test_texts,
        ]
        return self.stages.ensure(
            f"vectorizers/{name}", dependencies, partial(self._fit_vectorizer, name)
        )

    def vectorizer(self, name: str) -> TermWeights:
        """Load a vectorizer with a bounded vocabulary from the store."""
        return self._load_vectorizer(self.save_vectorizer(name).part("model"))

    def vectorize(self, name: str, texts: DataFrame) -> DataFrame:
        """Replace the normalized text in `texts` with vectors, using the saved vectorizer."""
        if self.holds_counts(name):
            return vectorizers.count_vectors(
                texts, self.analyzer(name), self.save_vectorizer(name).read()
            )
        return self.vectorizer(name).transform(texts).drop(NORMALIZED)

    def save_vectors(self, name: str) -> Snapshot:
        """Save the vector set for `name`, which is a vectorizer name or FLAGS_COUNT."""
        if name == FLAGS_COUNT:
            return self._save_flagged_counts()
        vectorizer = self.save_vectorizer(name)

        def build(snapshot: Snapshot) -> None:
            is_tfidf = not self.holds_counts(name) and name != "scaled_count"
            vectors = (
                self.vectorizer(name).tally(self.texts())
                if is_tfidf
                else self.vectorize(name, self.texts())
            )
            snapshot.write(vectors, partition_by=["split"])
            unlimited_from = 0 if self.analyzer(name).max_terms is None else None
            snapshot.notes |= {
                "width": vectorizer.notes["width"],
                "unlimited_from": unlimited_from,
            }

        return self.stages.ensure(f"vectors/{name}", [vectorizer], build)

    def _save_flagged_counts(self) -> Snapshot:
        """Save count vectors prefixed with flag indicators. Quarantine test letters with unseen flag values."""
        flags = list(self.config.model_flags)

        def build(snapshot: Snapshot) -> None:
            letters = self.features(*flags).join(
                self.texts(), LETTER_GROUP_KEY, "left_semi"
            )
            letters = checkpoint(letters.select(*KEY, *map(quoted, flags)))
            vectors, rejected = vectorizers.prepend_flags(
                self.vectors("count"), letters, flags
            )
            snapshot.notes |= {
                "width": vectors.width,
                "unlimited_from": vectors.unlimited_from,
            }
            save_rejected = partial(
                self.store.save, "quarantine/unknown_flag_values", rejected
            )
            run_concurrently(
                self.spark,
                [
                    partial(snapshot.write, vectors.rows, partition_by=["split"]),
                    save_rejected,
                ],
            )

        sources = [
            self._saved_feature(name)[1] for name in _filter_stored_features(flags)
        ]
        return self.stages.ensure(
            f"vectors/{FLAGS_COUNT}",
            [self.save_vectors("count"), flags, *sources],
            build,
        )

    def vectors(self, name: str) -> VectorSet:
        snapshot = self.save_vectors(name)
        df = (
            self.vectorizer(name).weigh(snapshot.read())
            if "counts" in snapshot.schema().names
            else snapshot.read()
        )
        return VectorSet(df, snapshot.notes["width"], snapshot.notes["unlimited_from"])

    def training_set(self, vectors: VectorSet) -> TrainingSet:
        train_df = vectors.split("train").withColumn(
            "label", self.labels.code(col("category"))
        )
        return TrainingSet(
            train_df, vectors.width, len(self.labels.names), vectors.unlimited_from
        )

    # Topics

    def _topic_basis(self) -> list:
        return [self.save_vectors("tfidf_ngram"), self.config.topics]

    def topic_model(self) -> LocalLDAModel:
        if snapshot := self.stages.find(TOPICS, self._topic_basis()):
            return LocalLDAModel.load(snapshot.part("model"))
        tfidf_vectors = self.vectors("tfidf_ngram")
        return self.config.topics.fit(tfidf_vectors.split("train"), tfidf_vectors.width)

    def save_topics(self) -> Snapshot:
        def build(snapshot: Snapshot) -> None:
            model = self.topic_model()
            topics = infer_topic_distributions(model, self.vectors("tfidf_ngram").rows)
            run_concurrently(
                self.spark,
                [
                    partial(snapshot.write, topics),
                    partial(model.save, snapshot.part("model")),
                ],
            )

        return self.stages.ensure(TOPICS, self._topic_basis(), build)

    # Word sequences

    def save_word_index(self) -> Snapshot:
        def build(snapshot: Snapshot) -> None:
            snapshot.write(sequences.index_words(self.texts()))

        return self.stages.ensure("word_index", [self._save_texts()], build)

    def save_sequences(self) -> Snapshot:
        def build(snapshot: Snapshot) -> None:
            snapshot.write(
                sequences.encode(self.texts(), self.save_word_index().read())
            )

        return self.stages.ensure("id_sequences", [self.save_word_index()], build)

    @cached_property
    def sequence_length(self) -> int:
        return sequences.compute_sequence_length(self.texts("letter_length"))

    def save_embeddings(self) -> Snapshot:
        def build(snapshot: Snapshot) -> None:
            snapshot.write(
                self.config.embedding.fit(
                    self.save_sequences().read(), self.save_word_index().read()
                )
            )

        return self.stages.ensure(
            "word_vectors", [self.save_sequences(), self.config.embedding], build
        )
