from tests.compare import spark_rows
from vidtally.plans import ingest
from vidtally.session import scratch_path
from vidtally.sources.tables import Tables
from vidtally.streaming.upserts import channel_upsert


def test_batches_in_any_order_replayed_and_compacted_give_one_table(spark, sf001):
    pulls = Tables(spark, sf001).channel_pulls
    sink = channel_upsert(spark, scratch_path(spark, "upserts"))
    late, early = pulls.where("hash(pull_id) % 2 = 0"), pulls.where("hash(pull_id) % 2 <> 0")
    for number, batch in enumerate((late, early)):
        sink(batch, number)
    sink(early, 1)
    want = spark_rows(ingest.flatten_channel_pulls(pulls))
    assert spark_rows(sink.read()) == want
    stored = spark.read.parquet(sink.table_path)
    assert stored.count() > len(want)
    sink.compact([r[0] for r in stored.select("ExtractionDay").distinct().collect()])
    assert spark_rows(sink.read()) == want
    assert spark.read.parquet(sink.table_path).count() == len(want)
