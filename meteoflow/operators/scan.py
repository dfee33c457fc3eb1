"""Order-dependent scans that stay parallel when one key holds most rows.

A window partitioned by city alone puts a hot city in one task.  Instead,
rows are range-partitioned on (key, order): the range partitioner samples the
data and cuts a hot key into several balanced *segments*, each a contiguous
run of the key's order.  A scan then runs in two levels:

1. inside each segment with ordinary window functions (bounded groups), and
2. across the segments of a key using one summary row per segment, which is
   small (at most keys + partitions rows).

The segment assignment is fixed by a reliable checkpoint so every later pass
sees the same segments, also after an executor is lost and work is redone.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.session import checkpoint_dir

SEG = "_seg"
_FAR_PAST = -(2 ** 62)


SEGMENTS_CONF = "meteoflow.scan.segments"
#: Rows of a segment, about; a segment is held whole by one task.
ROWS_PER_SEGMENT = 200_000


def _num_segments(rows: DataFrame) -> int:
    """Segments for a scan: one per ``ROWS_PER_SEGMENT`` rows, at least the default
    parallelism.  ``meteoflow.scan.segments`` forces a count."""
    spark = rows.sparkSession
    forced = spark.conf.get(SEGMENTS_CONF, None)
    if forced:
        return int(forced)
    return max(spark.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_SEGMENT))


def stored(df: DataFrame) -> DataFrame:
    """The rows, worked out once and kept in the checkpoint folder, for plans that read them more than once."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def segment(df: DataFrame, keys: Sequence[str], order: Sequence[str], num_segments: int | None = None) -> DataFrame:
    """Tag rows with ``_seg``: balanced, contiguous ranges of (keys, order).

    The rows are stored first, as they are read to count, to sample and to deal them out.
    """
    rows = stored(df)
    n = num_segments or _num_segments(rows)
    tagged = rows.repartitionByRange(n, *keys, *order).withColumn(SEG, F.spark_partition_id())
    return tagged.checkpoint(eager=True)


def _join_on(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "left") -> DataFrame:
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(r[f"__r_{c}"])
        cond = part if cond is None else cond & part
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in cols])


def prefix_scan(seg: DataFrame, keys: Sequence[str], order: Sequence[str],
                sums: dict[str, Column] | None = None, lags: dict[str, Column] | None = None) -> DataFrame:
    """Per-key inclusive running sums and previous-row values over segmented rows.

    ``sums`` maps an output name to a numeric Column (flags are cast to long);
    ``lags`` maps an output name to a Column whose value on the previous row
    of the same key is wanted (NULL on the key's first row).
    """
    sums, lags = sums or {}, lags or {}
    local_w = Window.partitionBy(*keys, SEG).orderBy(*order)
    running = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordering = F.struct(*order)
    cols = {f"__loc_{n}": F.sum(c.cast("long")).over(running) for n, c in sums.items()}
    cols.update({f"__lag_{n}": F.lag(c).over(local_w) for n, c in lags.items()})
    cols["__first_in_seg"] = F.row_number().over(local_w) == 1
    local = seg.withColumns(cols)

    aggs = [F.sum(c.cast("long")).alias(f"__tot_{n}") for n, c in sums.items()]
    aggs += [F.max_by(c, ordering).alias(f"__last_{n}") for n, c in lags.items()]
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("__rows")]
    totals = seg.groupBy(*keys, SEG).agg(*aggs)
    seg_w = Window.partitionBy(*keys).orderBy(SEG)
    before = seg_w.rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys, SEG,
        *[F.coalesce(F.sum(f"__tot_{n}").over(before), F.lit(0)).alias(f"__carry_{n}") for n in sums],
        *[F.lag(f"__last_{n}").over(seg_w).alias(f"__carry_lag_{n}") for n in lags],
    )
    joined = _join_on(local, carry, [*keys, SEG])
    out = joined.withColumns(
        {n: F.col(f"__carry_{n}") + F.col(f"__loc_{n}") for n in sums}
        | {n: F.when(F.col("__first_in_seg"), F.col(f"__carry_lag_{n}")).otherwise(F.col(f"__lag_{n}"))
           for n in lags})
    drop = [c for c in out.columns if c.startswith("__loc_") or c.startswith("__lag_")
            or c.startswith("__carry_") or c == "__first_in_seg"]
    return out.drop(*drop)


def with_position(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """Add a 1-based position in the global ``order`` without a single-task window.

    Rows are range-partitioned on the order; each segment numbers its rows and
    adds the row count of all earlier segments.
    """
    seg = segment(df, [], order)
    counts = seg.groupBy(SEG).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(SEG, F.coalesce(F.sum("__n").over(
        Window.orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"))
    local = seg.withColumn("__local", F.row_number().over(Window.partitionBy(SEG).orderBy(*order)))
    # one row per segment: bounded by the partition count, so it is broadcast
    joined = local.join(F.broadcast(offsets), SEG)
    return joined.withColumn(name, (F.col("__before") + F.col("__local")).cast("bigint")).drop(
        "__before", "__local", SEG)


# ---------------------------------------------------------------- cooldown ---

def _chain_scenarios(t: np.ndarray, gap: int) -> list[tuple[int, int]]:
    """For one sorted segment: (start time, exit time) of every possible entry.

    Entering with last-kept time L, the first kept row is the first with
    t > L + gap; from there the kept chain is fixed.  Only rows in the first
    ``gap`` of the segment (plus the first row after it) can start a chain.
    """
    m = len(t)
    limit = int(np.searchsorted(t, t[0] + gap, "right"))
    starts = [i for i in range(limit) if i == 0 or t[i] != t[i - 1]]
    if limit < m:
        starts.append(limit)
    memo: dict[int, int] = {}
    out = []
    for s in starts:
        path, k = [], s
        while k < m and k not in memo:
            path.append(k)
            k = int(np.searchsorted(t, t[k] + gap, "right"))
        exit_t = memo[k] if k < m else int(t[path[-1]])
        for node in path:
            memo[node] = exit_t
        out.append((int(t[s]), exit_t))
    return out


def _walk(t: np.ndarray, carry: int, gap: int) -> list[int]:
    kept, k = [], int(np.searchsorted(t, carry + gap, "right"))
    while k < len(t):
        kept.append(k)
        k = int(np.searchsorted(t, t[k] + gap, "right"))
    return kept


def _key_runs(pdf: pd.DataFrame, keys: Sequence[str]) -> list[tuple[int, int]]:
    """[start, end) row ranges of consecutive equal keys in a sorted frame."""
    if len(pdf) == 0:
        return []
    codes = pdf.groupby(list(keys), sort=False, dropna=False).ngroup().to_numpy()
    cuts = np.flatnonzero(np.diff(codes)) + 1
    starts = np.concatenate([[0], cuts])
    ends = np.concatenate([cuts, [len(pdf)]])
    return list(zip(starts.tolist(), ends.tolist()))


def greedy_cooldown(rows: DataFrame, keys: Sequence[str], time_col: str, tie_order: Sequence[str],
                    id_cols: Sequence[str], gap_micros: int) -> DataFrame:
    """Rows kept by 'at most one per key per gap, measured from the last kept row'.

    Within a key, rows are taken by ascending time (ties by ``tie_order``); a
    row is kept when its time is more than ``gap_micros`` after the last kept
    row.  Returns the ``id_cols`` of kept rows.

    Exact and parallel: rows are range-partitioned on (key, time) into
    balanced segments (one per partition).  A key that lies inside one
    segment is decided there.  Only the first and last key of each segment can
    continue across a boundary; for those, the segment reports how every
    possible entry state maps to an exit state (chains are memoised, so this
    is linear).  The reports (at most two keys per partition) are chained per
    key, and each segment is walked once from its true entry state.
    """
    order = ["__t", *tie_order]
    staged = rows.where(F.col(time_col).isNotNull()).select(
        *keys, *id_cols, *[c for c in tie_order if c not in id_cols],
        F.unix_micros(F.col(time_col)).alias("__t"))
    seg = segment(staged, keys, order)
    key_fields = [f for f in seg.schema.fields if f.name in keys]
    sort_cols = [*keys, *order]

    def frame(batches) -> pd.DataFrame:
        parts = list(batches)
        if not parts:
            return pd.DataFrame()
        pdf = pd.concat(parts, ignore_index=True)
        return pdf.sort_values(sort_cols, kind="mergesort", ignore_index=True)

    scen_schema = T.StructType(key_fields + [T.StructField(SEG, T.IntegerType()),
                                             T.StructField("start_us", T.LongType()),
                                             T.StructField("exit_us", T.LongType())])

    def boundary_scenarios(batches):
        pdf = frame(batches)
        runs = _key_runs(pdf, keys)
        if not runs:
            return
        out = []
        for a, b in {runs[0], runs[-1]}:
            t = pdf["__t"].to_numpy(dtype=np.int64)[a:b]
            head = {k: pdf[k].iloc[a] for k in keys}
            for start, exit_t in _chain_scenarios(t, gap_micros):
                out.append({**head, SEG: int(pdf[SEG].iloc[a]), "start_us": start, "exit_us": exit_t})
        yield pd.DataFrame(out, columns=[f.name for f in scen_schema.fields])

    summary = seg.mapInPandas(boundary_scenarios, scen_schema)

    carry_schema = T.StructType(key_fields + [T.StructField(SEG, T.IntegerType()),
                                              T.StructField("carry_us", T.LongType())])

    def resolve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([SEG, "start_us"], kind="mergesort")
        last, out = _FAR_PAST, []
        for seg_id, part in pdf.groupby(SEG, sort=True):
            out.append((seg_id, last))
            starts = part["start_us"].to_numpy(dtype=np.int64)
            exits = part["exit_us"].to_numpy(dtype=np.int64)
            j = int(np.searchsorted(starts, last + gap_micros, "right"))
            if j < len(starts):
                last = int(exits[j])
        head = {k: pdf[k].iloc[0] for k in keys}
        return pd.DataFrame([{**head, SEG: s, "carry_us": c} for s, c in out])

    # at most two keys per partition: bounded by the partition count, so broadcast
    carry = F.broadcast(summary.groupBy(*keys).applyInPandas(resolve, carry_schema))
    kept_schema = T.StructType([f for f in seg.schema.fields if f.name in id_cols])

    def walk(batches):
        pdf = frame(batches)
        if len(pdf) == 0:
            return
        times = pdf["__t"].to_numpy(dtype=np.int64)
        entry = pdf["carry_us"].fillna(_FAR_PAST).to_numpy(dtype=np.int64)
        picked = []
        for a, b in _key_runs(pdf, keys):
            picked.extend(a + i for i in _walk(times[a:b], int(entry[a]), gap_micros))
        yield pdf.iloc[picked][list(id_cols)]

    with_carry = _join_on(seg, carry, [*keys, SEG], "left")
    return with_carry.mapInPandas(walk, kept_schema)


# ---------------------------------------------------------------- live log ---

def _log_walk(thresholds: np.ndarray, produced: np.ndarray, last: int) -> np.ndarray:
    """Which batches log, when ``last`` is the latest event time logged before the first of them."""
    logs = np.zeros(len(thresholds), dtype=bool)
    for i, (threshold, latest) in enumerate(zip(thresholds.tolist(), produced.tolist())):
        if last < threshold:
            logs[i] = True
            last = max(last, latest)
    return logs


def _log_function(thresholds: np.ndarray, produced: np.ndarray, highest: int) -> list[tuple[int, int]]:
    """What a run of batches makes of the latest logged time, for every such time up to ``highest``.

    Returns steps (from, exit): a time at or after ``from``, and before the next step, becomes ``exit``, or
    stays as it is where ``exit`` is the far past.
    """
    n = len(thresholds)

    def next_change(last: int, begin: int) -> int:
        """The first batch from ``begin`` that logs something later than ``last``."""
        i, width = max(begin, int(np.searchsorted(thresholds, last, "right"))), 1
        while i < n:
            later = np.flatnonzero(produced[i:i + width] > last)
            if len(later):
                return i + int(later[0])
            i, width = i + width, width * 2
        return n

    times = np.concatenate([thresholds, produced])
    exits: dict[int, int] = {}
    steps: list[tuple[int, int]] = []
    for start in np.unique(np.append(times[times <= highest], _FAR_PAST)).tolist():
        path, k = [], next_change(start, 0)
        while k < n and k not in exits:
            path.append(k)
            k = next_change(int(produced[k]), k + 1)
        leaves = exits[k] if k < n else int(produced[path[-1]]) if path else _FAR_PAST
        exits.update(dict.fromkeys(path, leaves))
        if not steps or steps[-1][1] != leaves:
            steps.append((start, leaves))
    return steps


def logging_batches(batches: DataFrame, keys: Sequence[str], in_pieces: bool = True) -> DataFrame:
    """The ``keys`` and ``batch_id`` of the batches that log anything.

    Each row is one batch of a key: it logs when the latest time logged before it is under its ``threshold``, and then
    brings that time up to ``produced``. ``logged`` is the key's latest time before all its batches. Thresholds rise
    with ``batch_id``; a missing time counts as the far past.

    A key's batches are cut into pieces that hold a bounded number of rows. The pieces of a key that has several are
    first turned into functions from the latest logged time before a piece to the one after it. They cover only times that
    earlier pieces can leave, usually those of one cooldown, so they are short. These functions are applied one after the
    other, then every piece is decided on its own. Without ``in_pieces`` all batches of a key meet in one task, which
    takes fewer passes where they are known to be few.
    """
    rows = batches.select(*keys, "batch_id", *[F.coalesce(c, F.lit(_FAR_PAST)).alias(c) for c in ("threshold", "produced", "logged")])
    key_fields = [f for f in rows.schema.fields if f.name in keys]

    def runs(parts):
        """The sorted rows of a partition, and where each key and piece begins and ends in them."""
        found = list(parts)
        if not found:
            return None, []
        piece = [*keys, SEG] if SEG in found[0] else keys
        pdf = pd.concat(found, ignore_index=True).sort_values([*piece, "batch_id"], kind="mergesort", ignore_index=True)
        return pdf, _key_runs(pdf, piece)

    def decide(parts):
        pdf, places = runs(parts)
        if places:
            # One frame for all keys: a frame for each of them would take most of the time where keys are many.
            threshold, produced, logged = (pdf[c].to_numpy() for c in ("threshold", "produced", "logged"))
            logs = [_log_walk(threshold[a:b], produced[a:b], int(logged[a])) for a, b in places]
            yield pdf.loc[np.concatenate(logs), [*keys, "batch_id"]]

    decided = T.StructType([*key_fields, T.StructField("batch_id", T.LongType())])
    if not in_pieces:
        return rows.repartition(*keys).mapInPandas(decide, decided)

    pieces = segment(rows, keys, ["batch_id"])
    before = Window.partitionBy(*keys).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    highest = pieces.groupBy(*keys, SEG).agg(F.max("produced").alias("top"), F.first("logged").alias("first")).select(
        *keys, SEG, F.greatest("first", F.max("top").over(before)).alias("highest"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("of_key")).where("of_key > 1").drop("of_key")

    def functions(parts):
        pdf, places = runs(parts)
        for run in (pdf.iloc[a:b] for a, b in places):
            steps = _log_function(run["threshold"].to_numpy(), run["produced"].to_numpy(), int(run["highest"].iloc[0]))
            yield pd.DataFrame(steps, columns=["start", "leaves"]).assign(**{c: run[c].iloc[0] for c in [*keys, SEG, "logged"]})[
                [f.name for f in stepped.fields]]

    def apply(steps: pd.DataFrame) -> pd.DataFrame:
        last, entered = int(steps["logged"].iloc[0]), []
        for piece, part in steps.sort_values([SEG, "start"]).groupby(SEG, sort=True):
            entered.append((piece, last))
            leaves = int(part["leaves"].iloc[int(np.searchsorted(part["start"].to_numpy(), last, "right")) - 1])
            last = last if leaves == _FAR_PAST else leaves
        return pd.DataFrame(entered, columns=[SEG, "entered"]).assign(**{c: steps[c].iloc[0] for c in keys})[[*keys, SEG, "entered"]]

    piece_fields = [*key_fields, T.StructField(SEG, T.IntegerType())]
    stepped = T.StructType([*piece_fields, *[T.StructField(c, T.LongType()) for c in ("logged", "start", "leaves")]])
    entries = _join_on(pieces, highest, [*keys, SEG], "inner").mapInPandas(functions, stepped).groupBy(*keys).applyInPandas(
        apply, T.StructType([*piece_fields, T.StructField("entered", T.LongType())]))
    return (_join_on(pieces, entries, [*keys, SEG]).withColumn("logged", F.coalesce("entered", "logged")).drop("entered")
            .repartition(*keys, SEG).mapInPandas(decide, decided))
