import pyarrow as pa

from lumbung.llm.tasks import limit_arrow_batch_size

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_arrow_batch_size(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    limit_arrow_batch_size(session := spark.newSession())
    text_df = session.range(3_000, numPartitions=1).selectExpr(
        "lpad(id, 10000, 'x') AS text"
    )
    assert (
        max(text_df.mapInArrow(get_batch_sizes, "size bigint").collect()).size < 9 << 20
    )


def test_preserves_user_configured_batch_limit(spark):
    (session := spark.newSession()).conf.set(MAX_BATCH_BYTES_CONF, "32m")
    original_limit = session.conf.get(MAX_BATCH_BYTES_CONF)
    limit_arrow_batch_size(session)
    assert session.conf.get(MAX_BATCH_BYTES_CONF) == original_limit
