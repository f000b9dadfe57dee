"""The left-join changelog as a stream over two inputs that both keep arriving.

Left and right rows arrive through one stream (tagged by side).  Every micro-batch:

1. reads the rows of earlier batches kept in the state tables, which are stored by hash bucket of
   the join key: only the buckets of the keys that the batch touches are opened;
2. treats its own rows as arriving after everything earlier (the order is batch, then time),
   and, within the batch, in time order with right rows first; a change reports the time of
   the row that caused it;
3. derives the changes caused by its own rows (see ``changelog_left_join``) and writes them,
   then adds its rows to the state tables.

Each batch writes into folders of its own that a replay replaces and reads only batches
before its own, so a restart from the checkpoint neither loses nor repeats a change.  The state
tables grow with the inputs, as a left join without a time bound must.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.changelog import changelog_left_join
from eddy.operators.joins import maybe_broadcast
from eddy.sources.keyed import PartsTable

SIDE = "_side"


def changelog_writer(key: str, left_id: str, ts: str, left_cols: Sequence[str], right_cols: Sequence[str],
                     state_path: str, out_path: str):
    """A ``foreachBatch`` function turning tagged rows (``_side`` 'L' or 'R') into changes."""
    def _process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            _apply(spark, batch, batch_id)
        finally:
            batch.unpersist()

    kept: dict[str, PartsTable] = {}

    def _state(side: str, rows: DataFrame) -> PartsTable:
        if side not in kept:
            columns = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields]
            kept[side] = PartsTable(f"{state_path}/{side}", ", ".join([*columns, "arrived bigint"]), bucket=key)
        return kept[side]

    def _apply(spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        left_new = batch.where(F.col(SIDE) == "L").select(left_id, key, ts, *[c for c in left_cols if c not in (left_id, key)])
        right_new = batch.where(F.col(SIDE) == "R").select(key, ts, *right_cols)
        touched = left_new.select(key).unionByName(right_new.select(key)).distinct()

        def tagged(side: str, new: DataFrame) -> DataFrame:
            # Arrival order: earlier batches first, then time; the struct compares in that order.
            seen = _state(side, new).rows(spark, batch_id - 1, touched)
            old = seen.join(maybe_broadcast(touched), key, "left_semi").withColumn("_new", F.lit(False))
            fresh = new.withColumn("_new", F.lit(True)).withColumn("arrived", F.lit(batch_id).cast("bigint"))
            both = old.unionByName(fresh)
            return both.withColumn("_order", F.struct(F.col("arrived").alias("b"), F.col(ts).alias("t")))

        left, right = tagged("left", left_new), tagged("right", right_new)
        changes = changelog_left_join(left, right, key, left_id, "_order", "_order", left_cols, right_cols, "_new")
        changes = changes.withColumn("change_ts", F.col("change_ts.t"))
        changes.orderBy("change_ts", "is_add").write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
        for side, rows in (("left", left_new), ("right", right_new)):
            _state(side, rows).add(rows.withColumn("arrived", F.lit(batch_id).cast("bigint")), batch_id)
    return _process


def tag_sides(left: DataFrame, right: DataFrame, ts_left: str, ts_right: str, ts: str = "ts") -> DataFrame:
    """Union two streams into one with a side tag and a common time column."""
    l = left.withColumn(SIDE, F.lit("L")).withColumnRenamed(ts_left, ts)
    r = right.withColumn(SIDE, F.lit("R")).withColumnRenamed(ts_right, ts)
    return l.unionByName(r, allowMissingColumns=True)


def read_changes(spark: SparkSession, out_path: str, schema: str) -> DataFrame:
    """All changes written so far in the order they took effect: by batch, then time, and
    withdrawals before the adds of the same time."""
    try:
        return spark.read.schema(f"{schema}, batch_id BIGINT").parquet(out_path).orderBy("batch_id", "change_ts", "is_add").drop("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], schema)
