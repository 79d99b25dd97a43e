"""Test that Python workers receive small Arrow batches unless the session sets its own limit."""

import pyarrow as pa

from cartlens.llm.batches import SLICE_BYTES, use_small_batches


def max_batch_size(session) -> int:
    def measure_batches(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    use_small_batches(session)
    texts = session.range(2000, numPartitions=1).selectExpr(
        "repeat('word ', 2000) AS text"
    )
    return max(
        row.size for row in texts.mapInArrow(measure_batches, "size long").collect()
    )


def test_batch_size_is_within_slice_limit(spark):
    assert max_batch_size(spark.newSession()) <= SLICE_BYTES


def test_session_batch_limit_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "16m")
    assert max_batch_size(session) > 3 * SLICE_BYTES
