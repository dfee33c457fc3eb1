"""The consumer stream equals the batch operators, whatever the micro-batching,
and replaying a committed micro-batch changes nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meteoflow.operators import history, state
from meteoflow.plans import queries as q
from meteoflow.schemas import CURRENT_COLUMNS, HISTORY_COLUMNS
from meteoflow.sources.tables import read_table
from meteoflow.streaming.jobs import consume

AS_OF = "2025-04-25 11:40:00"


@pytest.fixture(scope="module")
def split_topic(spark, data_root):
    """The landed topic of the odd tables cut into files at whole arrival hours."""
    folder = os.path.join(data_root, "odd")
    topic = tempfile.mkdtemp(prefix="topic-")
    msgs = read_table(spark, folder, "messages")
    cuts = ["2025-04-24 08:00:00", "2025-04-24 20:00:00", "2025-04-25 04:00:00"]
    bounds = [None] + cuts + [None]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = msgs
        if lo:
            part = part.where(F.col("timestamp") >= F.to_timestamp(F.lit(lo)))
        if hi:
            part = part.where(F.col("timestamp") < F.to_timestamp(F.lit(hi)))
        part.write.parquet(f"{topic}/file={i}")
    return folder, topic


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_equals_batch(spark, split_topic):
    folder, topic = split_topic
    consumer = consume(spark, folder, topic_folder=topic, max_files_per_trigger=1)
    assert len(consumer.store.committed()) == 4
    assert same(consumer.current().select(*CURRENT_COLUMNS), q.latest_per_city(spark, folder).select(*CURRENT_COLUMNS))
    assert same(history.retain(consumer.history_rows(), AS_OF).select(*HISTORY_COLUMNS),
                q.retention(spark, folder).select(*HISTORY_COLUMNS))
    prior = read_table(spark, folder, "alert_log")
    assert same(history.retain(state.alert_table(prior, consumer.logged()), AS_OF),
                q.stream_alert_table_batch(spark, folder))
    outbox = consumer.store.read("outbox", consumer.schemas["outbox"])
    assert same(outbox, q.notification_outbox(spark, folder).select(*outbox.columns))


def test_replayed_batch_changes_nothing(spark, split_topic):
    folder, topic = split_topic
    consumer = consume(spark, folder, topic_folder=topic, max_files_per_trigger=1)
    before = consumer.history_rows().count(), consumer.current().count(), consumer.logged().count()
    batch = spark.read.parquet(f"{topic}/file=1").drop("file")
    consumer.process(batch, 1)
    after = consumer.history_rows().count(), consumer.current().count(), consumer.logged().count()
    assert before == after


def test_streaming_hourly_rollup_equals_batch(spark, split_topic):
    from meteoflow.streaming.rollup import hourly_rollup_stream, read_rollup
    folder, topic = split_topic
    stations = read_table(spark, folder, "stations")
    store = hourly_rollup_stream(spark, stations, topic, tempfile.mkdtemp(prefix="rollup-"), max_files_per_trigger=1)
    got = read_rollup(store, spark, stations)
    want = q.hourly_station_rollup(spark, folder)
    cols = ["city", "hour", "readings", "temp_min", "temp_max", "wind_max", "worst_level"]
    assert same(got.select(*cols), want.select(*cols))
    close = got.alias("g").join(want.alias("w"), ["city", "hour"]).where(
        (F.abs(F.col("g.temp_avg") - F.col("w.temp_avg")) > 1e-9)
        | (F.abs(F.col("g.precip_sum") - F.col("w.precip_sum")) > 1e-9))
    assert close.count() == 0


def test_topic_as_file_or_folder_gives_the_same(spark, data_root):
    from meteoflow.streaming.jobs import stream_source
    odd = os.path.join(data_root, "odd")
    folder = tempfile.mkdtemp(prefix="landed-")
    read_table(spark, odd, "messages").repartition(3).write.parquet(f"{folder}/messages.parquet")
    got, want = ({(r["partition"], r["offset"]): bytes(r["value"]) for r in stream_source(spark, f).collect()} for f in (folder, odd))
    assert got and got == want
    with pytest.raises(FileNotFoundError):
        stream_source(spark, os.path.join(folder, "nothing"))


def stored_tables(consumer):
    names = ("current", "history", "alerts", "latch", "outbox")
    return {n: consumer.store.read(n, consumer.schemas[n]) for n in names}


def test_copies_landed_later_are_stored_once(spark, split_topic):
    folder, _ = split_topic
    topic = tempfile.mkdtemp(prefix="copies-")
    messages = read_table(spark, folder, "messages")
    out = tempfile.mkdtemp(prefix="copied-")
    messages.write.parquet(f"{topic}/part=1")
    first = {n: t.count() for n, t in stored_tables(consume(spark, folder, topic_folder=topic, out=out)).items()}
    fresh = messages.orderBy(F.desc("timestamp")).limit(1).withColumn("offset", F.col("offset") + 1_000_000)
    messages.unionByName(fresh).write.parquet(f"{topic}/part=2")
    again = consume(spark, folder, topic_folder=topic, out=out)
    assert len(again.store.committed()) == 2
    rows = stored_tables(again)
    assert first["history"] <= rows["history"].count() <= first["history"] + 1
    assert rows["current"].count() == first["current"]


def issues_of(consumer):
    return consumer.issues().select("batch_id", "partition", "offset", "check", "message")


def test_batches_cut_by_triggers_are_judged_as_a_whole(spark, data_root):
    """Files end within 30-second batches, and the third one lands before the second."""
    folder = os.path.join(data_root, "odd")
    topic, out = tempfile.mkdtemp(prefix="cut-"), tempfile.mkdtemp(prefix="cut-out-")
    messages = read_table(spark, folder, "messages")
    cuts = ["1970-01-01", "2025-04-24 06:00:03", "2025-04-24 12:00:04", "2025-04-25 00:00:05", "2100-01-01"]
    for i in (0, 2, 1, 3):
        messages.where(F.col("timestamp").between(cuts[i], F.lit(cuts[i + 1]).cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND"))).write.parquet(f"{topic}/part={i}")
        consumer = consume(spark, folder, topic_folder=topic, out=out)
    assert same(issues_of(consumer), q.dq_issues(spark, folder).select(*issues_of(consumer).columns))
    assert same(consumer.logged(), q.alert_log_insert(spark, folder).select(*consumer.logged().columns))
    assert same(consumer.outbox(), q.notification_outbox(spark, folder).select(*consumer.outbox().columns))


def files_below(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_a_stream_that_expires_keeps_what_is_not_a_day_old(spark, split_topic):
    folder, topic = split_topic
    consumer = consume(spark, folder, topic_folder=topic, max_files_per_trigger=1, expire=True)
    end = consumer.store.latest()["cleaned"] + 30
    rows = q.history_append(spark, folder).where(f"event_time IS NULL OR unix_micros(event_time) >= {end - 86400} * 1000000L")
    assert same(consumer.history_rows().select(*HISTORY_COLUMNS), rows.select(*HISTORY_COLUMNS))
    assert same(consumer.current().select(*CURRENT_COLUMNS), q.latest_per_city(spark, folder).select(*CURRENT_COLUMNS))
    assert same(consumer.outbox(), q.notification_outbox(spark, folder).select(*consumer.outbox().columns))
