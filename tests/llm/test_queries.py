"""End-to-end tests for the queries and the corpus pipeline."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from tests.helpers import collect_sorted_rows, run_concurrently
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from textlens.llm import queries
from textlens.llm.piece_encoding import decode_pieces
from textlens.session import checkpoint

# Maps each query to its input table and expected output schema prefix.
ROW_PRESERVING_QUERIES = {
    queries.embedding_duplicates: (
        "embeddings",
        "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    ),
    queries.document_languages: (
        "documents",
        "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    ),
    queries.document_shards: (
        "documents",
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int",
    ),
    queries.simhash_duplicates: (
        "documents",
        "doc_id:bigint,fingerprint:string,component_id:bigint",
    ),
    queries.sentence_pieces: (
        "documents",
        "doc_id:bigint,piece_ids:array<int>,n_pieces:int,round_trip:boolean",
    ),
    queries.repeated_passages: (
        "documents",
        "doc_id:bigint,text:string,removed_words:int",
    ),
    queries.mixing_rates: (
        "documents",
        "doc_id:bigint,source:string,tokens:int,posteriors:map<string,double>",
    ),
    queries.url_verdicts: (
        "pages",
        "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    ),
    queries.token_files: (
        "documents",
        "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    ),
}
PASSAGE = generate_text(999, 60)


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_concurrently(
        {
            query: lambda query=query: checkpoint(query(spark, sample_dir))
            for query in ROW_PRESERVING_QUERIES
        }
    )


def write_corpus(spark, data_dir, docs, labels: list[tuple]) -> str:
    docs.write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(
        labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(
    "query", ROW_PRESERVING_QUERIES, ids=lambda query: query.__name__
)
def test_query_returns_one_row_per_input_row(spark, sample_dir, results, query):
    (table, schema_prefix), result = (
        ROW_PRESERVING_QUERIES[query],
        results[query].result(),
    )
    assert result.schema.simpleString().startswith(f"struct<{schema_prefix}")
    key = result.columns[0]
    assert collect_sorted_rows(result, key) == collect_sorted_rows(
        queries.read_table(spark, sample_dir, table), key
    )


def test_held_out_language_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, results
):
    docs = queries.read_table(spark, sample_dir, "documents")
    predictions = results[queries.document_languages].result()
    rows = predictions.join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    match_counts = Counter(row.lang_pred == row.lang for row in rows if row.held_out)
    assert match_counts[True] >= 0.99 * match_counts.total()
    relabelled = docs.withColumn(
        "lang", when(queries.is_held_out(), "xx").otherwise(col("lang"))
    )
    assert collect_sorted_rows(
        queries.with_languages(relabelled), "doc_id", "lang_pred"
    ) == collect_sorted_rows(predictions, "doc_id", "lang_pred")


def test_nearest_neighbours_queries_every_twentieth_vector(spark, sample_dir):
    neighbours = queries.nearest_neighbours(spark, sample_dir)
    query_ids = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "embeddings").where("vec_id % 20 = 0"),
        "vec_id",
    )
    assert collect_sorted_rows(neighbours, "query_id", "rank") == [
        (query_id, rank) for (query_id,) in query_ids for rank in range(1, 21)
    ]
    assert neighbours.first().audited_recall >= 0.9


def test_document_shards_reports_record_size_and_checksum(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, documents(spark, [(1, None), (2, "é")]), []
    )
    actual = collect_sorted_rows(
        queries.document_shards(spark, data_dir), "doc_id", "size", "text_crc32", "law"
    )
    assert actual == [(1, 8, 0, "key"), (2, 10, zlib.crc32("é".encode()), "key")]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    languages = ["aa", "bb"]
    sources = ["hot", "hot", "hot", "small", None]
    clean_rows = [
        (
            doc_id,
            generate_text(doc_id, 120, languages[doc_id % 2]),
            languages[doc_id % 2],
            sources[doc_id % 5],
        )
        for doc_id in range(60)
    ]
    shared_passage_rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 150)} {PASSAGE} {generate_text(-doc_id - 1000, 150)}",
            None,
            "hot",
        )
        for doc_id in (70, 71, 72)
    ]
    duplicate_rows = [
        clean_rows[0],
        (80, clean_rows[2][1].upper()),
        (None, clean_rows[3][1]),
        (81, PASSAGE),
    ]
    non_alpha_rows = [
        (90 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS[:3] + ["12 34 ?!"])
    ]
    rows = [
        *clean_rows,
        *shared_passage_rows,
        *duplicate_rows,
        *non_alpha_rows,
        (100, generate_text(100, 30_000), "aa", "hot"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "lang_pred", "removed_words", "rate", "tokens"
    )
    data_dir = write_corpus(
        spark,
        tmp_path,
        docs,
        [(doc_id, int(doc_id % 7 > 0), None) for doc_id in range(40)],
    )

    stage_outputs = [docs]
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage_outputs.append(checkpoint(stage(spark, stage_outputs[-1], data_dir)))
        assert stage_outputs[-1].dtypes == docs.dtypes
    filtered, deduplicated, cleaned, resampled = (
        collect_sorted_rows(result, "doc_id", "text", "n_chars")
        for result in stage_outputs[1:]
    )
    assert len(filtered) == len(rows) - len(non_alpha_rows)
    assert [row[0] for row in deduplicated] == [*range(60), 70, 71, 72, 81, 100]
    shortened = [
        (doc_id, text.replace(f"{PASSAGE} ", ""))
        for doc_id, text, *_ in shared_passage_rows[1:]
    ]
    assert cleaned == [
        *deduplicated[:61],
        *((doc_id, text, len(text)) for doc_id, text in shortened),
        deduplicated[-1],
    ]
    assert set(resampled) <= set(cleaned) and resampled != cleaned

    encoded = corpus_pipeline.run(spark, data_dir)
    assert collect_sorted_rows(decode_pieces(encoded), "doc_id", "text") == [
        row[:2] for row in resampled
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, documents(spark, []), [])
        ).collect()
        == []
    )
