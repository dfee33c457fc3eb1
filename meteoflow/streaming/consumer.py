"""The consumer job: topic stream -> checks, enrichment and committed tables.

Each Spark micro-batch is processed once by ``foreachBatch``: quality checks
on all decoded rows, quarantine of rows without a city, then enrichment and
the writes of history, alert log, latch, outbox and current tables, then one
commit.  Several 30-second logical batches may arrive in one Spark
micro-batch; every operator is keyed by the logical batch and ordered by
arrival, so the tables equal those of processing the logical batches one by
one.

The tables always equal those of one run, in arrival order, over everything
that came so far.  A logical batch of which more arrives is judged again as a
whole.  Messages that belong before others already processed make their cities
be replayed from the last state saved before them, and the alerts and
notifications of these cities from there on are replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow import rules
from meteoflow.operators import history, quality, state
from meteoflow.operators.enrich import enrich, registry_zones
from meteoflow.schemas import CANDIDATE_COLUMNS, DECODED_COLUMNS, MESSAGE_SCHEMA
from meteoflow.sources.topic import MESSAGE_IDENTITY, decode_messages, dedup_messages, micro_batch_id
from meteoflow.streaming.events import EVENTS, FailureListener
from meteoflow.streaming.store import Change, TableStore
from meteoflow.streaming.upkeep import clean, merge

ALERT_LOG_COLUMNS = ["city", "alert_level", "timestamp"]
QUARANTINE = "partition int, offset long, arrival timestamp, batch_id long, reason string, value_text string"
#: Replaced folders that stay for readers that began before the last commits.
KEPT_FOR_READERS = 8


def _empty_messages(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], MESSAGE_SCHEMA)


class ObservationConsumer:
    """foreachBatch handler writing the service tables into a ``TableStore``.

    ``expire`` deletes history and alerts older than a day once an hour and when the stream stops, and with them the
    decoded rows and states that later messages could still change.
    """

    def __init__(self, spark: SparkSession, stations: DataFrame, prior_log: DataFrame, store: TableStore,
                 trigger_seconds: int = rules.TRIGGER_SECONDS,
                 on_write: Callable[[int, str], None] | None = None, expire: bool = False):
        self.spark = spark
        self.stations = stations
        self.prior_log = prior_log.select(*ALERT_LOG_COLUMNS, "id", "local_timestamp", "alert_message")
        self.store = store
        self.trigger_seconds = trigger_seconds
        self.on_write = on_write
        self.expire = expire
        self.expected = stations.count()
        self.intervals = F.broadcast(registry_zones(stations)).cache()
        self.schemas = self._schemas()

    def _schemas(self) -> dict:
        decoded = decode_messages(_empty_messages(self.spark), self.trigger_seconds, keep_text=True).drop("value_text")
        enriched = enrich(decoded.drop("topic"), self.stations, self.intervals)
        notes = enriched.select(*state.NOTIFICATION_COLUMNS)
        alerts = self._alert_rows(self.prior_log.limit(0), state.alert_candidates(enriched))
        return {
            "decoded": decoded.schema,
            "current": state.latest_per_city(enriched).schema,
            "history": history.history_rows(enriched).schema,
            "alerts": alerts.schema,
            "latch": enriched.select("city", "alert_level").schema,
            "cooldown": state.cooldown_state(log=self.prior_log.limit(0)).schema,
            "outbox": state.notification_outbox(notes).schema,
            "issues": quality.issues_with_order(decoded.drop("topic"), 0).select(*quality.ISSUE_COLUMNS).schema,
            "events": EVENTS,
            "quarantine": QUARANTINE,
        }

    def _alert_rows(self, earlier: DataFrame, logged: DataFrame) -> DataFrame:
        """Rows of the alert log as stored; those of the earlier log have no batch."""
        rows = state.alert_table(earlier, logged, with_arrival=True)
        return rows.withColumn("batch_id", micro_batch_id(F.col("arrival"), self.trigger_seconds))

    # -- state readers ---------------------------------------------------------
    def _read(self, table: str, since: int | None = None) -> DataFrame:
        return self.store.read(table, self.schemas[table], since)

    def current(self) -> DataFrame:
        return self._read("current")

    def logged(self) -> DataFrame:
        """Alerts that the stream logged."""
        return self._read("alerts").where(F.col("batch_id").isNotNull()).select(*CANDIDATE_COLUMNS)

    def alerts(self) -> DataFrame:
        """The whole alert log: the earlier one and what the stream logged."""
        return self._read("alerts")

    def decoded(self) -> DataFrame:
        """Decoded messages of all batches that could still be judged anew."""
        return self._read("decoded").select(*DECODED_COLUMNS)

    def latch(self) -> DataFrame:
        return self._read("latch")

    def history_rows(self) -> DataFrame:
        return self._read("history")

    def outbox(self) -> DataFrame:
        return self._read("outbox")

    def issues(self) -> DataFrame:
        return self._read("issues")

    def events(self) -> DataFrame:
        """Operator events: quality digests, freshness and failures."""
        return self._read("events")

    # -- one micro-batch -------------------------------------------------------
    def _written(self, epoch: int, table: str) -> None:
        if self.on_write is not None:
            self.on_write(epoch, table)

    def _not_stored(self, batch: DataFrame) -> DataFrame:
        """Messages of the batch, each once, that are not stored yet.

        Copies of a message carry its arrival, so only folders with the batch's own arrivals are read."""
        messages = dedup_messages(batch)
        if not self.store.folders("decoded"):
            return messages
        first = batch.agg(F.min(micro_batch_id(F.col("timestamp"), self.trigger_seconds))).first()[0]
        stored = self._read("decoded", first).where(F.col("batch_id") >= F.lit(first)).select(*MESSAGE_IDENTITY)
        return messages.join(stored, MESSAGE_IDENTITY, "left_anti")

    def _instant(self, batch_id: int) -> datetime:
        """End of a logical batch."""
        return datetime.fromtimestamp((batch_id + 1) * self.trigger_seconds, tz=timezone.utc)

    def process(self, batch: DataFrame, epoch: int) -> None:
        if self.store.is_committed(epoch):
            return
        held = []
        try:
            landed = decode_messages(self._not_stored(batch), self.trigger_seconds, deduplicate=False, keep_text=True)
            # Only the quarantine needs texts; held for every message, they would take most of the memory.
            landed = landed.withColumn("value_text", F.when(F.col("city").isNull(), F.col("value_text"))).persist()
            held.append(landed)
            first, last = landed.agg(F.min("batch_id"), F.max("batch_id")).first()
            if first is None:
                return
            change = self.store.change()
            newest = max(last, change.state.get("last_batch", last))
            self._judge(change, epoch, landed, first, last, held)
            quarantine = landed.where(F.col("city").isNull()).select(
                "partition", "offset", "arrival", "batch_id",
                F.when(F.col("malformed"), "malformed").otherwise("no city").alias("reason"), "value_text")
            change.add("quarantine", quarantine, first, last)
            self._written(epoch, "quarantine")
            enriched = enrich(landed.select(*DECODED_COLUMNS), self.stations, self.intervals).persist()
            held.append(enriched)
            rows = history.history_rows(enriched)
            change.add("history", history.retain(rows, f"{self._instant(newest):%Y-%m-%d %H:%M:%S}") if self.expire else rows, first, last)
            self._written(epoch, "history")
            self._alert(change, epoch, enriched, first, last, held)
            change.add("decoded", landed.drop("value_text"), first, last)
            self._written(epoch, "decoded")
            change.replace("current", state.upsert_current(self.current(), enriched))
            self._written(epoch, "current")
            now = newest * self.trigger_seconds
            cleaned = change.state.get("cleaned", now)
            change.commit(epoch, last_batch=newest, cleaned=cleaned)
            self.store.drop_replaced(KEPT_FOR_READERS)
        finally:
            for df in held:
                df.unpersist()
        if self.expire and now >= cleaned + 3600:
            self.clean()

    def _judge(self, change: Change, epoch: int, landed: DataFrame, first: int, last: int, held: list) -> None:
        """Quality issues and digests of the landed batches, each judged as a whole."""
        rows = landed.select(*DECODED_COLUMNS)
        if first <= change.state.get("last_batch", first - 1):
            touched = rows.select("batch_id").distinct().persist()
            held.append(touched)
            rows = rows.unionByName(self._read("decoded", first).select(*DECODED_COLUMNS).join(touched, "batch_id", "left_semi"))
            for table, batch in (("issues", "batch_id"), ("events", "CAST(batch AS BIGINT)")):
                old = [f for f in change.tables.get(table, []) if f["last"] is not None and f["last"] >= first and f["first"] <= last]
                if old:
                    kept = self.store.load([f["path"] for f in old], self.schemas[table]).withColumn("__batch", F.expr(batch))
                    kept = kept.join(touched.select(F.col("batch_id").alias("__batch")), "__batch", "left_anti").drop("__batch")
                    change.add(table, kept, min(f["first"] for f in old), max(f["last"] for f in old))
                    change.drop(table, old)
        issues = quality.issues_with_order(rows, self.expected).persist()
        held.append(issues)
        change.add("issues", issues.select(*quality.ISSUE_COLUMNS), first, last)
        self._written(epoch, "issues")
        change.add("events", quality.digest_events(quality.issue_digest(issues)), first, last)
        self._written(epoch, "events")

    def _alert(self, change: Change, epoch: int, enriched: DataFrame, first: int, last: int, held: list) -> None:
        """Log alerts and notify, from the last state saved before these rows on."""
        states = change.state.get("states", [])
        valid = [s for s in states if s["last_batch"] < first]
        start = valid[-1] if valid else states[0] if change.state.get("forgotten") else None
        late = bool(states) and start is not states[-1]
        since = start["last_batch"] + 1 if start else 0

        def saved(kind: str, of: dict | None) -> DataFrame:
            return self.store.load([of[kind]] if of else [], self.schemas[kind])

        rows, latch = enriched, saved("latch", start)
        cooldown = saved("cooldown", start) if start else state.cooldown_state(log=self.prior_log)
        if late:
            cities = enriched.select("city").distinct().persist()
            passed = self._read("decoded", since).where(F.col("batch_id") >= since).join(cities, "city", "left_semi")
            rows = enriched.unionByName(enrich(passed.select(*DECODED_COLUMNS), self.stations, self.intervals)).persist()
            held += [cities, rows]
            latch, cooldown = (t.join(cities, "city", "left_semi") for t in (latch, cooldown))
        logged = state.alert_log_insert(state.alert_candidates(rows), trigger_seconds=self.trigger_seconds, prior_state=cooldown, in_pieces=False).persist()
        held.append(logged)
        notes = state.notification_latch(rows, latch).withColumn("batch_id", micro_batch_id(F.col("arrival"), self.trigger_seconds))
        new = {"alerts": self._alert_rows(self.prior_log if not states else self.prior_log.limit(0), logged),
               "outbox": state.notification_outbox(notes, keep=["batch_id"])}
        after = {"latch": state.latch_after(rows, latch), "cooldown": state.cooldown_state(logged=logged, previous=cooldown)}
        if late:
            after = {kind: t.unionByName(saved(kind, states[-1]).join(cities, "city", "left_anti")) for kind, t in after.items()}
        for table, found in new.items():
            old = [f for f in change.tables.get(table, []) if f["last"] >= since] if late else []
            if old:
                stored = self.store.load([f["path"] for f in old], found.schema)
                replayed = F.when(F.col("batch_id") >= since, F.col("city")).alias("__city")
                kept = stored.select("*", replayed).join(cities.select(F.col("city").alias("__city")), "__city", "left_anti")
                found = found.unionByName(kept.drop("__city"))
            change.add(table, found, min([first, *[f["first"] for f in old]]), max([last, *[f["last"] for f in old]]))
            change.drop(table, old)
            self._written(epoch, table)
        kept = [s for s, later in zip(valid, [*valid[1:], None]) if later is None or self._hour(s) != self._hour(later)]
        change.discard(s[kind] for s in states if s not in kept for kind in after)
        now = {"last_batch": max(last, change.state.get("last_batch", last))} | {kind: change.write(t) for kind, t in after.items()}
        change.state["states"] = [*kept, now]
        change.tables["latch"] = [{"path": now["latch"]}]
        self._written(epoch, "latch")

    def _hour(self, saved: dict) -> int:
        return saved["last_batch"] * self.trigger_seconds // 3600

    def clean(self) -> None:
        """Delete expired rows, and decoded rows and states from before them, and merge small folders."""
        last = self.store.latest().get("last_batch")
        if last is None:
            return
        clean(self.store, self.schemas, self._instant(last))
        horizon = last - rules.RETENTION_HOURS * 3600 // self.trigger_seconds
        change = self.store.change()
        old = [f for f in change.tables["decoded"] if f["last"] < horizon]
        change.drop("decoded", old)
        *earlier, now = change.state["states"]
        change.state["states"] = [*[s for s in earlier if s["last_batch"] >= horizon], now]
        change.discard(s[kind] for s in earlier if s["last_batch"] < horizon for kind in ("latch", "cooldown"))
        for table in ("decoded", "outbox", "issues", "events", "quarantine"):
            merge(change, table, self.schemas[table])
        change.commit(cleaned=last * self.trigger_seconds, forgotten=bool(old) or change.state.get("forgotten", False))
        self.store.drop_replaced(KEPT_FOR_READERS)


def run_consumer(spark: SparkSession, stream: DataFrame, consumer: ObservationConsumer, checkpoint: str,
                 available_now: bool = True, trigger_seconds: int = rules.TRIGGER_SECONDS) -> None:
    """Start the streaming query and wait; a failure is recorded as an event, then raised."""
    name = f"observations-{uuid.uuid4().hex}"
    listener = FailureListener(consumer.store, name)
    writer = stream.writeStream.queryName(name).foreachBatch(consumer.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds")
    spark.streams.addListener(listener)
    try:
        writer.start().awaitTermination()
    finally:
        listener.ended.wait(60)
        spark.streams.removeListener(listener)
    if consumer.expire:
        consumer.clean()
