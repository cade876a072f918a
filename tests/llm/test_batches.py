"""Tests for text batching and per-task memory use."""

import pyarrow as pa
from pyspark.sql import functions as F

from returnscope.llm import batches, toxicity
from tests.llm.samples import EDGE_CASE_TEXTS, prose


def test_map_texts_limits_batch_size_for_long_texts(spark, set_conf):
    set_conf({"spark.sql.execution.arrow.maxBytesPerBatch": "64MB"})
    texts_df = spark.range(2_000, numPartitions=1).selectExpr(
        "rpad(id, 10000, ' word') AS text"
    )

    def make_batch_size_fn():
        return lambda batch: pa.repeat(batch.get_total_buffer_size(), len(batch))

    sizes_df = texts_df.select(
        batches.map_texts(F.col("text"), make_batch_size_fn, "long").alias("bytes")
    )
    row_count, max_batch_bytes = sizes_df.agg(F.count("bytes"), F.max("bytes")).first()
    assert row_count == 2_000 and max_batch_bytes < 5 * 2**20


def test_toxicity_models_sharing_windows_match_individual_compression_savings():
    def make_word_digests(seed):
        return (
            b"".join(map(toxicity._word_digest, prose(seed).split()))
            + toxicity._PADDING
        )

    models = [
        toxicity.ToxicityModel(make_word_digests(0), make_word_digests(seed), 8)
        for seed in (1, 2)
    ]
    texts = pa.array([prose(1), prose(2), *EDGE_CASE_TEXTS[1:]])
    joint_scores = toxicity._build_compression_scorer(models)(texts).tolist()
    assert joint_scores == [
        toxicity._build_compression_scorer([model])(texts)[0].tolist()
        for model in models
    ]
    assert (
        joint_scores[0][0] > joint_scores[0][1]
        and joint_scores[1][1] > joint_scores[1][0]
    )
