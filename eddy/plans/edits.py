"""Page-edit feed jobs: bytes per editor, even changes, most active editors per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.ranking import top_n_per_group
from eddy.operators.windows import tumbling_agg
from eddy.sources.tables import read_table


def edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edit_events")


def editor_totals(e: DataFrame):
    """Grouping and aggregate of the per-editor byte totals (batch or stream input)."""
    return e.where(F.col("editor").isNotNull()), ["editor"], [F.sum("byte_diff").alias("total")]


def editor_bytes_5s_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net signed byte change per editor in 5 s event-time windows, in one batch plan."""
    e, keys, aggs = editor_totals(edits(spark, data_dir))
    out = tumbling_agg(e, "edit_ts", 5_000, keys, aggs)
    return out.select("editor", "window_start", "window_end", F.col("total").cast("bigint"))


def editor_bytes_5s(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Net signed byte change per editor in 5 s event-time windows, from the edit feed read as a
    stream; late edits add to their window's total, so none is dropped."""
    from eddy.session import run_dir
    from eddy.sources.keyed import PartsTable, merged_by
    from eddy.sources.tables import stream_table
    from eddy.streaming.jobs import merge_into, run_until_done

    out = out_dir or run_dir(spark, "editor-bytes")
    e, keys, aggs = editor_totals(stream_table(spark, data_dir, "edit_events"))
    table = PartsTable(f"{out}/table", "editor STRING, window_start TIMESTAMP, window_end TIMESTAMP, total BIGINT",
                       merged_by([*keys, "window_start", "window_end"], {"total": F.sum}))
    run_until_done(merge_into(e, lambda rows: tumbling_agg(rows, "edit_ts", 5_000, keys, aggs), table,
                              f"{out}/checkpoint", available_now=True))
    return table.read(spark)


def edit_even_diff_2s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of even byte changes, all editors together, in 2 s windows."""
    e = edits(spark, data_dir).where(F.pmod("byte_diff", F.lit(2)) == 0)
    out = tumbling_agg(e, "edit_ts", 2_000, [], [F.sum("byte_diff").alias("total")])
    return out.select("window_start", "window_end", F.col("total").cast("bigint"))


def editor_hourly_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three editors with the most edits in each hour, with their net bytes."""
    e = edits(spark, data_dir).where(F.col("editor").isNotNull())
    per_editor = tumbling_agg(e, "edit_ts", 3_600_000, ["editor"],
                              [F.count(F.lit(1)).alias("n_edits"), F.sum("byte_diff").alias("n_bytes")])
    ranked = top_n_per_group(per_editor, ["window_start"], [F.col("n_edits").desc(), F.col("editor").asc()], 3)
    return ranked.select("window_start", "window_end", "editor", "n_edits",
                         F.col("n_bytes").cast("bigint"), F.col("rnk").cast("int"))
