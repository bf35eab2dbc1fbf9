"""Tests for topic distribution inference. All vectors are synthetic."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, spark_partition_id

from tests.helpers import collect_sorted_rows
from textlens.models.stages import SparseVectorBuilder
from textlens.models.topics import TopicModel, infer_topic_distributions
from textlens.session import core_count


def test_topic_inference_repartitions_single_partition_across_all_cores(spark):
    columns = (
        "'train' AS split",
        "id AS pk_id",
        "array(id % 3, 3 + id % 5) AS indices",
        "array(0.6D, 0.8D) AS values",
    )
    vectors_df = spark.range(0, 300, 1, 1).selectExpr(*columns)
    model = TopicModel(3, 1, 2).fit(vectors_df, 8)
    distributions = collect_sorted_rows(
        infer_topic_distributions(model, vectors_df).select(
            "pk_id", "topics", spark_partition_id()
        )
    )
    expected_df = model.transform(
        SparseVectorBuilder(width=8).transform(vectors_df)
    ).select("pk_id", vector_to_array(col("topics")))
    assert [row[:2] for row in distributions] == collect_sorted_rows(expected_df)
    assert len({row[2] for row in distributions}) >= core_count(spark)
