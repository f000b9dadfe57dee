"""Event-time windows on a stream under the exact per-row watermark rule.

Structured Streaming moves its watermark between micro-batches.  These jobs apply the rule
row by row instead: the watermark before a row is the largest event time of every row that
arrived earlier minus the delay, and a row does not count in a window whose end minus 1 ms is at
or before it.  Each window is written once, when the watermark has passed it.

A micro-batch takes the rows that are due (see `eddy.streaming.state.ArrivalOrder`), finds every
row's watermark with a parallel prefix scan, merges their partial aggregates into those of the
windows still open, writes the windows that are complete and keeps the rest.  `results` adds the
windows that the rows read so far would give if the input ended now.  That changes no state: if
more input comes, the stream goes on as if nobody had asked.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.time import epoch_ms, floor_ms, ms_to_ts, window_end_ms
from eddy.operators.hot_items import pruned_window_counts
from eddy.operators.lateness import is_late, open_sliding_windows
from eddy.operators.ranking import top_n_per_group
from eddy.operators.scan import prefix_scan
from eddy.operators.windows import holds_window, pane_sums
from eddy.session import run_dir
from eddy.streaming.state import ArrivalOrder, StateTable

# How a partial aggregate of each kind merges with another.
MERGE = {"min": F.min, "max": F.max, "sum": F.sum, "count": F.sum}


class WindowStream:
    """What all windowed jobs share; subclasses say how rows become partial results and windows.

    Call the object as a ``foreachBatch`` function.  ``event_ms`` names the event time (epoch ms),
    ``arrival`` the columns that order the rows.  Without ``order``, batches arrive in that order.
    """

    late = True

    def __init__(self, event_ms: str, arrival: Sequence[str], delay_ms: int, path: str, partial_schema: str,
                 window_schema: str, order: ArrivalOrder | None = None,
                 sink: Callable[[DataFrame, int], None] | None = None):
        self.event_ms, self.arrival, self.delay_ms, self.order = event_ms, arrival, delay_ms, order
        self.path, self.window_schema, self.sink = path, window_schema, sink
        self.open = StateTable(f"{path}/open", partial_schema)
        self.clock = StateTable(f"{path}/clock", "max_ms BIGINT")

    def partials(self, rows: DataFrame, watermark: Column) -> DataFrame:
        """Partial results of the rows that are on time."""
        raise NotImplementedError

    def merged(self, partials: DataFrame) -> DataFrame:
        """One partial result per group."""
        raise NotImplementedError

    def last_ms(self) -> Column:
        """The last millisecond of the latest window that a partial result belongs to."""
        raise NotImplementedError

    def windows(self, partials: DataFrame, after: int | None, until: int | None) -> DataFrame:
        """The finished windows whose last millisecond is above ``after`` and at most ``until``."""
        raise NotImplementedError

    def _advance(self, rows: DataFrame, version: int) -> tuple[DataFrame, int | None, int | None]:
        """Partial results after these rows, and the clock before and after them."""
        spark = rows.sparkSession
        before = self.clock.read(spark, version).first() if version >= 0 else None
        before = before and before["max_ms"]
        if self.late:
            rows = prefix_scan(rows, self.arrival, self.event_ms, "max", "_before")
        else:
            rows = rows.withColumn("_before", F.lit(None).cast("bigint"))
        earlier = F.greatest("_before", F.lit(before).cast("bigint"))
        new = self.partials(rows, F.try_subtract(earlier, F.lit(self.delay_ms)))
        now = rows.agg(F.max(self.event_ms)).first()[0]
        after = max((v for v in (before, now) if v is not None), default=None)
        return self.merged(self.open.read(spark, version).unionByName(new)), before, after

    def _watermark(self, clock: int | None) -> int | None:
        return None if clock is None else max(clock - self.delay_ms, -2**63)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        rows = batch if self.order is None else self.order.take(batch, batch_id)
        partials, before, after = self._advance(rows, batch_id - 1)
        partials = partials.checkpoint()
        passed = self._watermark(after)
        if after is not None:
            done = self.windows(partials, self._watermark(before), passed)
            if self.sink is None:
                done.write.mode("overwrite").parquet(f"{self.path}/windows/batch_id={batch_id}")
            else:
                self.sink(done, batch_id)
        self.open.write(partials if passed is None else partials.where(self.last_ms() > F.lit(passed)), batch_id)
        self.clock.write(spark.createDataFrame([(after,)], self.clock.schema).coalesce(1), batch_id)
        batch.unpersist()

    def results(self, spark: SparkSession, at_end: bool = True) -> DataFrame:
        """All windows that the watermark of the rows read so far has passed, rows held back included; with
        ``at_end``, also the windows still open, as if the input ended here."""
        try:
            found = spark.read.schema(self.window_schema).parquet(f"{self.path}/windows").drop("batch_id")
        except AnalysisException:
            found = spark.createDataFrame([], self.window_schema)
        version = self.clock.latest(spark)
        if version < 0 or (self.order is None and not at_end):
            return found
        if self.order is None:
            partials, before, after = self.open.read(spark, version), self.clock.read(spark, version).first()["max_ms"], None
        else:
            partials, before, after = self._advance(self.order.waiting(spark, version), version)
            partials = partials.checkpoint()
        last = run_dir(spark, "open-windows")
        self.windows(partials, self._watermark(before), None if at_end else self._watermark(after)).write.parquet(last)
        return found.unionByName(spark.read.schema(self.window_schema).parquet(last))


class TumblingWindows(WindowStream):
    """Aggregates per key and tumbling window.

    ``keys`` is the DDL of the key columns ("" for none); ``aggs`` maps an output column to (min | max
    | sum | count, column), all whole numbers.  Finished windows (keys, window_start, window_end,
    aggregates) are appended to a table, or handed to ``sink(windows, batch_id)``, such as
    ``eddy.sources.jdbc.append_batches(url, table)``.
    """

    def __init__(self, event_ms: str, arrival: Sequence[str], delay_ms: int, size_ms: int, keys: str,
                 aggs: dict[str, tuple[str, str]], path: str, order: ArrivalOrder | None = None,
                 sink: Callable[[DataFrame, int], None] | None = None):
        values = [f"{name} BIGINT" for name in aggs]
        super().__init__(event_ms, arrival, delay_ms, path, ", ".join([*filter(None, [keys]), "_start BIGINT", *values]),
                         ", ".join([*filter(None, [keys]), "window_start TIMESTAMP", "window_end TIMESTAMP", *values]), order, sink)
        self.size_ms, self.aggs = size_ms, aggs
        self.keys = [column.split()[0] for column in keys.split(", ") if column]

    def partials(self, rows: DataFrame, watermark: Column) -> DataFrame:
        on_time = rows.where(~is_late(window_end_ms(self.event_ms, self.size_ms), watermark))
        start = floor_ms(self.event_ms, self.size_ms).alias("_start")
        values = [(F.count(F.lit(1)) if fn == "count" else MERGE[fn](column)).cast("bigint").alias(out)
                  for out, (fn, column) in self.aggs.items()]
        return on_time.groupBy(*self.keys, start).agg(*values).where(holds_window("_start", self.size_ms))

    def merged(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(*self.keys, "_start").agg(*[MERGE[fn](out).alias(out) for out, (fn, _) in self.aggs.items()])

    def last_ms(self) -> Column:
        return F.col("_start") + F.lit(self.size_ms - 1)

    def windows(self, partials: DataFrame, after: int | None, until: int | None) -> DataFrame:
        done = partials if until is None else partials.where(self.last_ms() <= F.lit(until))
        return done.select(*self.keys, ms_to_ts("_start").alias("window_start"),
                           ms_to_ts(F.col("_start") + F.lit(self.size_ms)).alias("window_end"), *self.aggs)


class RankedWindows(WindowStream):
    """The ``n`` items with the most rows in each sliding window, ties by item ascending.

    The state holds counts per item and pane of ``slide_ms``, with how many of the pane's windows the
    rows count in: one row per item and pane, not one per window.  With ``late=False`` no row can be
    late, as on a clock that the rows themselves arrive by.
    """

    def __init__(self, event_ms: str, arrival: Sequence[str], delay_ms: int, item: str, size_ms: int, slide_ms: int,
                 n: int, path: str, order: ArrivalOrder | None = None, late: bool = True):
        super().__init__(event_ms, arrival, delay_ms, path, f"{item} STRING, _pane BIGINT, _n_win INT, _v BIGINT",
                         f"window_start TIMESTAMP, window_end TIMESTAMP, {item} STRING, cnt BIGINT, rnk INT", order)
        if size_ms % slide_ms:
            raise ValueError("window size must be a multiple of the slide")
        self.item, self.size_ms, self.slide_ms, self.n, self.late = item, size_ms, slide_ms, n, late

    def partials(self, rows: DataFrame, watermark: Column) -> DataFrame:
        open_windows = open_sliding_windows(F.col(self.event_ms), watermark, self.size_ms, self.slide_ms) if self.late else None
        return pane_sums(rows, self.event_ms, self.slide_ms, self.size_ms, [self.item], open_windows, ms=True)

    def merged(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(self.item, "_pane", "_n_win").agg(F.sum("_v").alias("_v"))

    def last_ms(self) -> Column:
        return F.col("_pane") + F.lit(self.size_ms - 1)

    def windows(self, partials: DataFrame, after: int | None, until: int | None) -> DataFrame:
        counts = pruned_window_counts(partials, self.item, self.size_ms, self.slide_ms, self.n)
        last = epoch_ms("window_end") - F.lit(1)
        if after is not None:
            counts = counts.where(last > F.lit(after))
        if until is not None:
            counts = counts.where(last <= F.lit(until))
        ranked = top_n_per_group(counts, ["window_start"], [F.col("cnt").desc(), F.col(self.item).asc()], self.n)
        return ranked.select("window_start", "window_end", self.item, "cnt", F.col("rnk").cast("int"))
