"""Schema definitions for the input tables."""

KEY = ["split", "pk_id"]
# Key order for joins and grouping. Spark sorts fastest when the leading column has high cardinality.
LETTER_GROUP_KEY = ["pk_id", "split"]
LISTING_FIELDS = ["category", "master_tree", "file_type"]
SPLITS = ["train", "test"]

LISTING_SCHEMA = "pk_id bigint, category string, master_tree string, file_type string"

TABLE_SCHEMAS = {
    "train_set": LISTING_SCHEMA,
    "test_set": LISTING_SCHEMA,
    "letter_files": "pk_id bigint, split string, master_tree string, modified_at timestamp, body string",
    "letter_arrivals": (
        "arrival_id bigint, pk_id bigint, split string, category string, master_tree string, file_type string, "
        "modified_at timestamp, received_at timestamp, body string"
    ),
    "stored_features": "pk_id bigint, split string, store_version string, feature string, feature_value string",
    "stop_words": "word string, lang string",
    "flag_phrases": "feature string, phrase string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def order_id_columns_first(columns: list[str]) -> list[str]:
    """Move ID columns to the front for faster grouping (see LETTER_GROUP_KEY)."""
    return sorted(columns, key=lambda name: not name.endswith("_id"))
