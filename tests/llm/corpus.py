"""Document and embedding test data. All texts and languages are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
SYLLABLES = {
    "aa": "th er in an on st ly wh ea ing".split(),
    "bb": "sch ung keit ver ü ß ach ei tz pf".split(),
    "cc": "ción ñ ar os ue ll rr í mente ez".split(),
}
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row rest whole node parent leader first copies count bucket place version doc cut cuts words group vector "
    "features language query _salt _ways _draw _first order_0 source_number segment"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "two words",
    "12 34 ?!",
    "tab\tand\r\nbreaks\x0b\x0c",
    "İß ﬁ 𝒳 ▁ 梦  \x00",
]


def words(seed: int, n_words: int, lang: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    return " ".join(words(seed, n_words, lang))


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    return " ".join(
        f"{mark}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang, source) tuples. `lang` and `source` are optional."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return spark.createDataFrame(
        [(*row, None if row[1] is None else len(row[1])) for row in padded_rows],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("other") for name in (*INTERNAL_COLUMN_NAMES, *extra_columns)}
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
