"""What the stream job holds of a micro-batch while it writes the tables."""

import json
import random
from datetime import datetime, timedelta, timezone

from meteoflow.schemas import MESSAGE_SCHEMA
from meteoflow.sources.tables import read_table
from meteoflow.streaming.jobs import consume_topic

MESSAGES, NOTE = 2_000, 2_000


def test_message_texts_are_not_held(spark, data_root, tmp_path):
    """Each message carries a long member that no table stores; readings and notes are made up for the test."""
    pick, start = random.Random(1), datetime(2025, 4, 24, tzinfo=timezone.utc)
    value = lambda i: json.dumps({"city": f"City {i % 50}", "timestamp": "2025-04-24T00:00:00+00:00", "temperature_c": 20.5,
                                  "note": f"{pick.getrandbits(4 * NOTE):x}"}).encode()
    rows = [(b"", value(i), "readings", i % 4, i, start + timedelta(seconds=i), 0) for i in range(MESSAGES - 1)]
    rows.append((b"", b"no reading", "readings", 0, MESSAGES, start, 0))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/topic")
    size = lambda: sum(r.memSize() + r.diskSize() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo())
    held, before = {}, size()
    stations = spark.createDataFrame([(1, "City 1", "UTC")], "station_id long, city string, zone string")
    consumer = consume_topic(spark, f"{tmp_path}/topic", stations, read_table(spark, f"{data_root}/sf0.001", "alert_log").limit(0),
                             f"{tmp_path}/out", on_write=lambda epoch, table: held.update({table: size() - before}))
    assert 0 < held["quarantine"] < MESSAGES * NOTE / 2
    assert [r.value_text for r in consumer.store.read("quarantine", consumer.schemas["quarantine"]).collect()] == ["no reading"]
