"""Tests that operators leave the session config unchanged and limit batch sizes in any session."""

from pyspark.sql import functions as F

from gleanery.llm.execution import BATCH_BYTES, make_batch_udf, corpus_job, store


def test_udf_batch_size_is_bounded_with_default_config(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    batch_size_udf = make_batch_udf(
        lambda: lambda batch: [batch.nbytes] * len(batch), "long"
    )
    long_texts_df = session.range(3000, numPartitions=1).select(
        F.rpad("id", 10_000, "x").alias("text")
    )
    batch_sizes = store(long_texts_df.select(batch_size_udf("text"))).collect()
    assert len(batch_sizes) == 3000 and max(batch_sizes)[0] <= 2 * BATCH_BYTES
    assert session.conf.getAll == original_conf


def test_job_enables_shuffle_cleanup_temporarily_and_preserves_user_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "12345")
    original_conf = session.conf.getAll
    job_conf = corpus_job(lambda job_session: job_session.conf.getAll)(session)
    assert job_conf.items() - original_conf.items() == {
        ("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    }
    assert session.conf.getAll == original_conf
