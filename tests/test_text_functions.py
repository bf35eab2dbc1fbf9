"""Compare column expressions with pure Python. The texts are synthetic, and many are deliberately malformed."""

import random
import re
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests.helpers import run_sql
from textlens.functions.ratios import basis_points
from textlens.functions.stemming import joined_stems, porter_stem
from textlens.functions.text import unify_newlines
from textlens.functions.tokens import ngrams, tokenize
from textlens.operators.features import RAW_FEATURES, make_udf_feature
from textlens.operators.normalization import (
    KeepAscii,
    LowerCase,
    RemoveStopWords,
    Stem,
    normalizer,
)
from textlens.plans import sql


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def random_texts(fragments: list[str], count: int, max_fragments: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def reference_tokenize_piece(piece: str) -> list[str]:
    suffixes = []
    for pattern in (
        r"([^.]+)(\.)",
        r"(.*[^'])(')",
        r"(?ai)(.+)(n't|'s|'m|'d|'ll|'re|'ve)",
    ):
        if match := re.fullmatch(pattern, piece):
            piece, suffixes = match[1], [match[2], *suffixes]
    return [piece, *suffixes] if piece else []


def reference_tokenize(text: str) -> list[str]:
    """Apply the tokenization rules one character at a time."""
    tokens, piece, pos = [], "", 0
    while pos < len(text):
        symbol = next(
            (punct for punct in ("...", "--") if text.startswith(punct, pos)), text[pos]
        )
        if symbol == '"':
            delimiter_tokens = [
                (
                    "``"
                    if pos == 0 or text[pos - 1].isspace() or text[pos - 1] in "([{<"
                    else "''"
                )
            ]
        elif len(symbol) > 1 or symbol in ";@#$%&?!*()[]{}<>“”‘’«»":
            delimiter_tokens = [symbol]
        elif symbol in ",:" and not re.match("[0-9]", text[pos + 1 :]):
            delimiter_tokens = [symbol]
        else:
            delimiter_tokens = [] if symbol.isspace() else None
        if delimiter_tokens is None:
            piece += symbol
        else:
            tokens = tokens + reference_tokenize_piece(piece) + delimiter_tokens
            piece = ""
        pos += len(symbol)
    return tokens + reference_tokenize_piece(piece)


def test_tokenizer_examples(spark):
    examples = {
        "We don't agree.": "We do n't agree .",
        'He said "no" ("twice").': "He said `` no '' ( `` twice '' ) .",
        "e.g. 3,000.50 at 5:30, then...": "e.g. 3,000.50 at 5:30 , then ...",
        "the firms' he'd've CAN'T.": "the firms ' he'd 've CA N'T .",
        "a---b we’ve": "a -- -b we ’ ve",
    }
    assert evaluate(spark, tokenize, [*examples, "", None]) == [
        *map(str.split, examples.values()),
        [],
        None,
    ]


def test_tokenizer_matches_reference_implementation(spark):
    fragments = [
        *"ab1nN_é📎.-,:'\"(<;’ \n\x1f\x85 \u200b",
        "n't",
        "'s",
        "'LL",
        "'ve",
        "'ſ",
        "..",
        "''",
    ]
    texts = random_texts(fragments, 30_000, 9)
    assert evaluate(spark, tokenize, texts) == [
        reference_tokenize(text) for text in texts
    ]


def test_tokenizer_handles_very_long_tokens_and_whitespace(spark):
    long_tokens = ["x" * 500_000, "a-" * 200_000 + "b", "a.1,2'" * 80_000 + "b"]
    assert evaluate(spark, tokenize, [*long_tokens, " \n" * 200_000]) == [
        *([token] for token in long_tokens),
        [],
    ]


def test_ngrams_of_short_lists(spark):
    token_lists = [[], ["a"], ["a", "b"], ["a", "b", "a", "b"]]
    assert evaluate(
        spark, lambda tokens: ngrams(tokens, 3), token_lists, "array<string>"
    ) == [[], [], [], ["a b a", "b a b"]]


@pytest.mark.parametrize(
    "pair",
    """caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre plastered:plaster bled:bled
    motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop falling:fall hissing:hiss
    failing:fail filing:file happy:happi sky:sky relational:relat rational:ration conformabli:conform
    generalizations:gener oscillators:oscil adoption:adopt opinion:opinion probate:probat rate:rate cease:ceas
    controll:control roll:roll analogies:analogi possibly:possibli dying:dy as:as 1990s:1990""".split(),
)
def test_porter_stems(pair):
    word, stem = pair.split(":")
    assert porter_stem(word) == stem


def test_stemmer_matches_sql_implementation(empty_dir):
    fragments = [
        *"abeilosty1w",
        *"ational ization iviti ness ful ement ion ate ed ing eed ies bl ll iz ic al er".split(),
    ]
    words = sorted(set(random_texts(fragments, 20_000, 5)) - {""})
    statement = sql.complete(
        f"WITH words AS (SELECT {words} AS tokens) SELECT * FROM $porter_stems(words)"
    )
    stems = run_sql(empty_dir, statement).to_pydict()
    assert dict(zip(stems["token"], stems["stem"])) == {
        word: porter_stem(word) for word in words
    }


def test_joined_stems_distinguishes_empty_from_null(spark):
    token_lists = [["ponies", "ran"], [], None, ["ponies"]]
    assert evaluate(spark, joined_stems, token_lists, "array<string>") == [
        "poni ran",
        "",
        None,
        "poni",
    ]


def test_raw_features_match_python(spark):
    fragments = [
        "\n",
        "1",
        "01",
        ".",
        " ",
        " ",
        "\x1c",
        "\u200b",
        "A",
        "é",
        "📎",
        "\n1. a",
        "\n2.\nB",
    ]
    texts = random_texts(fragments, 3000, 12)
    item_numbers = [re.findall(r"\n([0-9]{1,2})\.\s[a-zA-Z]", text) for text in texts]
    expected = {
        "letter_length": [len(text) for text in texts],
        "word_count": [len(text.split()) for text in texts],
        "word_density": [len(text) / (len(text.split()) + 1) for text in texts],
        "enumeration_count": [len(matches) for matches in item_numbers],
        "enumeration_repeated": [
            len(set(matches)) < len(matches) for matches in item_numbers
        ],
    }
    assert {
        name: evaluate(spark, RAW_FEATURES[name], texts) for name in expected
    } == expected


def test_phrase_matching_ignores_case_but_not_whitespace(spark):
    texts = ["RESPONSES : ok", "response: ok", "response\n: ok", ""]
    assert evaluate(spark, RAW_FEATURES["response_presence"], texts) == [
        True,
        False,
        False,
        False,
    ]


def test_normalizes_line_endings(spark):
    assert evaluate(spark, unify_newlines, ["a\r\nb\rc\r\r\n\n"]) == ["a\nb\nc\n\n\n"]


def test_python_udf_feature(spark):
    count_uppercase = make_udf_feature(lambda text: sum(map(str.isupper, text)), "int")
    assert evaluate(spark, count_uppercase, ["AbC", "", None]) == [2, 0, None]


def test_basis_points_round_half_to_even(spark):
    pairs = [
        (part, total)
        for total in (1, 3, 32, 4000, 20_000, 8 * 10**12)
        for part in (0, 1, 3, 107, total // 32)
    ]
    actual = evaluate(
        spark,
        lambda pair: basis_points(pair[0], pair[1]),
        [*pairs, (0, 0)],
        "array<bigint>",
    )
    assert actual == [
        *(round(Fraction(10_000 * part, total)) for part, total in pairs),
        None,
    ]


@pytest.mark.parametrize(
    ("stage", "params", "expected"),
    [
        (LowerCase, {}, "the cafés, the ponies."),
        (RemoveStopWords, {"stopWords": ["the"]}, "The Cafés ponies"),
        (KeepAscii, {}, "The Cafs, the ponies."),
        (Stem, {}, "The Café , the poni ."),
    ],
)
def test_normalization_stage_runs_standalone_after_reload(
    spark, tmp_path, stage, params, expected
):
    stage(inputCol="text", outputCol="result", **params).save(str(tmp_path / "stage"))
    texts_df = spark.createDataFrame([("The Cafés, the ponies.",)], "text string")
    assert (
        stage.load(str(tmp_path / "stage")).transform(texts_df).first().result
        == expected
    )


def test_normalized_text_is_lowercase_ascii(spark):
    texts = random_texts([*"aZé.'\"’İ \n\r 📎", "the ", "Running"], 2000, 12)
    df = spark.createDataFrame([(text,) for text in texts], "body string")
    for row in normalizer(["the"]).transform(df).collect():
        assert row.text_normalized.isascii()
        assert row.text_normalized == " ".join(row.text_normalized.lower().split())
