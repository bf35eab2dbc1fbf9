import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import desc, expr
from tokenizers import Tokenizer

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from textlens.llm.batches import resolve_tokenizer_path
from textlens.llm.range_coder import compress, decompress
from textlens.llm.token_files import (
    DEFAULT_TOKENIZER,
    audit_token_files,
    read_token_files,
    write_token_files,
)
from textlens.llm.tokenizing import CachingTokenizer

EOS_ID = 2
FRAGMENTS = [
    *"ab Z7 \n\t\r'.,!-<|>éÉ×ß梦𝒳\x00\x1c\x85\xa0  　",
    "'s",
    "'ll",
    "the",
    "  ",
    "<|endoftext|>",
]
ROWS = [
    (None, "no id"),
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (20, generate_text(0, 30_000)),
    (21, "a #b<|endoftext|> c"),
]
ROWS += [(doc_id, generate_text(doc_id, doc_id % 90)) for doc_id in range(300, 30, -1)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(DEFAULT_TOKENIZER))


@pytest.fixture(scope="module")
def remembering(library):
    return CachingTokenizer(library.to_str())


@pytest.fixture
def path(spark, tmp_path, many_partitions):
    docs_df = with_conflicting_columns(documents(spark, ROWS), "ids", "start")
    write_token_files(docs_df, str(tmp_path / "tokens"), EOS_ID, block_ids=2_000)
    return str(tmp_path / "tokens")


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
    )
)
def test_caching_tokenizer_matches_full_text_encoding(library, remembering, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert remembering.encode(pa.array(texts)).to_pylist() == expected


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    text = "It's a Word,  isn't it?"
    actual = (
        CachingTokenizer(tokenizer.to_str()).encode(pa.array([text, None])).to_pylist()
    )
    assert actual == [tokenizer.encode(text, add_special_tokens=False).ids, []]


@pytest.mark.parametrize("count", [0, 1, 511, 513, 70_001])
@pytest.mark.parametrize("vocabulary_size", [1, 3, 50_257, 2**19])
def test_range_coder_round_trip(count, vocabulary_size):
    rng = np.random.default_rng(count)
    max_ids = np.full(count, vocabulary_size - 1)
    for ids in (
        rng.integers(vocabulary_size, size=count),
        rng.zipf(1.3, count) % vocabulary_size,
        max_ids,
    ):
        assert np.array_equal(
            decompress(compress(ids, vocabulary_size), count, vocabulary_size), ids
        )


def test_each_context_order_improves_compression():
    def bits_per_id(ids: np.ndarray) -> float:
        return 8 * len(compress(ids, 50_000)) / len(ids)

    rng = np.random.default_rng(0)
    second_order_ids = [1, 1]
    while len(second_order_ids) < 100_000:
        second_order_ids.append((second_order_ids[-1] + 3 * second_order_ids[-2]) % 101)
    assert 4 < bits_per_id(rng.integers(16, size=100_000)) < 4.5
    assert bits_per_id(np.tile(rng.permutation(1000), 100)) < 1
    assert bits_per_id(np.array(second_order_ids)) < 2


def test_token_files_contain_all_documents_in_order(spark, library, path):
    sorted_rows = sorted(ROWS, key=lambda row: -1 if row[0] is None else row[0])
    ids = [
        [*library.encode(text or "", add_special_tokens=False).ids, EOS_ID]
        for _, text in sorted_rows
    ]
    starts = list(accumulate(map(len, ids), initial=0))
    doc_ids = [doc_id for doc_id, _ in sorted_rows]
    assert collect_sorted_rows(
        read_token_files(spark, path), "start", "doc_id", "ids"
    ) == list(zip(starts, doc_ids, ids))
    expected_audit = [
        (start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for start, token_ids in zip(starts, ids)
    ]
    assert (
        collect_sorted_rows(
            audit_token_files(spark, path), "start", "n_tokens", "ids_crc32"
        )
        == expected_audit
    )


def test_block_can_be_read_independently(spark, path, tmp_path):
    blocks_df = spark.read.parquet(path)
    assert 1 < blocks_df.select("part").distinct().count() < blocks_df.count()
    blocks_df.orderBy(desc("offset")).limit(1).write.parquet(str(tmp_path / "one"))
    block_docs = dict(
        collect_sorted_rows(
            read_token_files(spark, str(tmp_path / "one")), "doc_id", "ids"
        )
    )
    assert (
        block_docs
        and block_docs.items()
        <= dict(
            collect_sorted_rows(read_token_files(spark, path), "doc_id", "ids")
        ).items()
    )


@pytest.mark.parametrize(
    ("column", "damage"),
    [("code", "overlay(code, X'00FF00', 30)"), ("ids_crc32", "-1L")],
)
def test_corruption_raises_checksum_mismatch(spark, path, tmp_path, column, damage):
    # Inject synthetic corruption.
    spark.read.parquet(path).withColumn(column, expr(damage)).write.parquet(
        str(tmp_path / "damaged")
    )
    with pytest.raises(PythonException, match="checksum mismatch"):
        read_token_files(spark, str(tmp_path / "damaged")).collect()


def test_empty_input_produces_empty_token_files(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "none"), EOS_ID)
    assert audit_token_files(spark, str(tmp_path / "none")).collect() == []
