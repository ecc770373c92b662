"""The streamed ingest and daily refresh end with the batch results, and a
restart from the checkpoint counts nothing twice."""

from compare import diff, spark_rows

from tickerpulse.jobs import common, ingest, rollup, streams


def test_stream_ingest_equals_batch_and_restarts(spark, odd_dir):
    state = common.output_dir(spark, "test-stream")
    first = spark_rows(streams.stream_ingest(spark, odd_dir, state_dir=state))
    batch = spark_rows(ingest.ingest_feed(spark, odd_dir))
    assert diff(first, batch) is None
    again = spark_rows(streams.stream_ingest(spark, odd_dir, state_dir=state))
    assert diff(again, batch) is None


def test_stream_daily_equals_full_refresh(spark, odd_dir):
    streamed = spark_rows(streams.stream_daily_sentiment(spark, odd_dir))
    assert diff(streamed, spark_rows(rollup.full_refresh(spark, odd_dir))) is None
