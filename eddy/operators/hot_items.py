"""Hot items: counts per item in sliding windows and the top N items of every window.

Rows are first summed per item and slide-sized pane; that pane table is written once and feeds
the rest.  The fan-out to sliding windows multiplies pane rows by size/slide (120 for 600 s
every 5 s):

* for the counts of every item in every window (``sliding_item_counts``) the fan-out groups on
  a 64-bit hash of the item instead of its text.  The hash is exact here, not approximate: the
  (hash, item) dictionary is checked for collisions in one small aggregation, and if two items
  ever share a hash the job groups on the item text instead;
* for the top N of every window (``top_items``) items that cannot reach a window's top N are
  pruned before the fan-out with exact block bounds (``pruned_window_counts``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.operators import joins
from eddy.operators.joins import fits_broadcast
from eddy.operators.ranking import top_n_per_group
from eddy.operators.scan import row_numbers
from eddy.functions.time import ms_to_ts
from eddy.operators.windows import fan_out, pane_sums
from eddy.session import work_dir

ITEM_ID = "_item_id"


def _dictionary(panes: DataFrame, item: str) -> tuple[DataFrame, DataFrame, bool, bool]:
    """(panes with item ids, dictionary, ids are unique, dictionary fits a broadcast)."""
    with_id = panes.withColumn(ITEM_ID, F.xxhash64(item))
    dictionary = with_id.select(ITEM_ID, item).distinct()
    stats = dictionary.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(ITEM_ID).alias("ids")).first()
    return with_id, dictionary, stats["n"] == stats["ids"], stats["n"] <= joins.BROADCAST_ROW_LIMIT


def _lookup(dictionary: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(dictionary) if small else dictionary


def _materialized_panes(rows: DataFrame, ts: Column | str, item: str, size_ms: int, slide_ms: int,
                        windows: Column | None, ms: bool) -> DataFrame:
    """The pane table, written once to the work folder: it feeds several branches and is far
    smaller than the rows it summarises."""
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    panes = pane_sums(rows, ts, slide_ms, size_ms, [item], windows, ms)
    work_dir(panes.sparkSession)
    return panes.checkpoint(eager=True)


def sliding_item_counts(rows: DataFrame, ts: Column | str, item: str, size_ms: int, slide_ms: int,
                        windows: Column | None = None, ms: bool = False) -> DataFrame:
    """window_start, window_end, item, cnt for every window and item with at least one row."""
    panes = _materialized_panes(rows, ts, item, size_ms, slide_ms, windows, ms)
    with_id, dictionary, unique, small = _dictionary(panes, item)
    if not unique:
        counts = fan_out(panes, [item], size_ms, slide_ms)
        return counts.select("window_start", "window_end", item, "cnt")
    counts = fan_out(with_id.drop(item), [ITEM_ID], size_ms, slide_ms)
    named = counts.join(_lookup(dictionary, small), ITEM_ID)
    return named.select("window_start", "window_end", item, "cnt")


def _windows_in_block(pane: Column, block: Column, half_ms: int, size_ms: int, slide_ms: int) -> Column:
    """Starts of the windows that contain ``pane`` and belong to ``block`` (a window starting at
    ``s`` belongs to block ``floor(s / half)``)."""
    first = F.greatest(block * F.lit(half_ms), pane - F.lit(size_ms - slide_ms))
    last = F.least(block * F.lit(half_ms) + F.lit(half_ms - slide_ms), pane)
    return F.when(first <= last, F.sequence(first, last, F.lit(slide_ms).cast("bigint")))


def _block_fan_out(rows: DataFrame, key: str, half_ms: int, size_ms: int, slide_ms: int) -> DataFrame:
    """(key, block, pane, n_win, v) rows -> (key, block, window start ms, count) within the block,
    respecting each pane's number of open windows."""
    starts = F.explode(_windows_in_block(F.col("_pane"), F.col("_block"), half_ms, size_ms, slide_ms))
    fanned = rows.select(key, "_block", "_pane", "_n_win", "_v", starts.alias("_start"))
    # Window i (0 = latest start) of a pane starts at pane - i * slide; keep i < n_win.
    open_rows = fanned.where((F.col("_pane") - F.col("_start")) / F.lit(slide_ms) < F.col("_n_win"))
    return open_rows.groupBy(key, "_block", "_start").agg(F.sum("_v").alias("cnt"))


def pruned_window_counts(panes: DataFrame, key: str, size_ms: int, slide_ms: int, n: int) -> DataFrame:
    """Exact counts per window for every item that can be among the top ``n`` of that window.

    A window of length ``size`` starting at ``s`` lies inside the block ``[kH, kH + H + size)``
    with ``k = floor(s / H)`` and ``H = size / 2``, so an item's count in the window is at most
    its count in the block.  The block's ``n`` largest items give, for each window, a lower
    bound on its ``n``-th largest count; the block threshold is the smallest such bound over
    its windows (0 when some window has fewer than ``n`` of them).  Items whose block count is
    below the threshold have fewer rows than ``n`` other items in every window of the block, so
    they are dropped before the fan-out.  With little skew nothing is pruned and the result is
    the same plain fan-out.
    """
    half = size_ms // 2 if (size_ms // 2) % slide_ms == 0 else size_ms
    per_block = (half + size_ms) // half
    blocks = F.explode(F.sequence(F.lit(0), F.lit(per_block - 1)))
    exploded = (panes.select(key, "_pane", "_n_win", "_v", blocks.alias("_j"))
                .select(key, "_pane", "_n_win", "_v",
                        (F.floor(F.col("_pane") / F.lit(half)) - F.col("_j")).alias("_block")))
    order = [F.col("cnt").desc(), F.col(key).asc()]
    block_totals = exploded.groupBy(key, "_block").agg(F.sum("_v").alias("_bc"))
    seeds = top_n_per_group(block_totals, ["_block"], [F.col("_bc").desc(), F.col(key).asc()], n, "_seed")
    seed_rows = exploded.join(seeds.select(key, "_block"), [key, "_block"])
    seed_counts = _block_fan_out(seed_rows, key, half, size_ms, slide_ms)
    nth = top_n_per_group(seed_counts, ["_block", "_start"], order, n, "_r").where(F.col("_r") == n)
    windows_per_block = half // slide_ms
    thresholds = nth.groupBy("_block").agg(F.min("cnt").alias("_t"), F.count(F.lit(1)).alias("_w")).select(
        "_block", F.when(F.col("_w") == windows_per_block, F.col("_t")).otherwise(F.lit(0)).alias("_t"))
    keep = block_totals.join(thresholds, "_block", "left").where(F.col("_bc") >= F.coalesce("_t", F.lit(0)))
    candidates = exploded.join(keep.select(key, "_block"), [key, "_block"])
    counts = _block_fan_out(candidates, key, half, size_ms, slide_ms)
    return counts.select(key, ms_to_ts("_start").alias("window_start"),
                         ms_to_ts(F.col("_start") + F.lit(size_ms)).alias("window_end"), "cnt")


def top_items(rows: DataFrame, ts: Column | str, item: str, size_ms: int, slide_ms: int, n: int,
              windows: Column | None = None, ms: bool = False, prune: bool = True) -> DataFrame:
    """window_start, window_end, item, cnt, rnk: the ``n`` items with the most rows in every
    sliding window, ties broken by item ascending; ``rnk`` runs 1..n.

    ``prune`` (the default) skips, block by block, the items that cannot reach a window's top
    ``n`` (see :func:`pruned_window_counts`), so only a small share of (item, pane) rows is
    fanned out.  Without it, items get dense ids in item order (a parallel numbering of the
    distinct items) so the full fan-out and the ranking work on integers; "count desc, id asc"
    is exactly "count desc, item asc", and the text is joined back to the ranked rows only.
    """
    if prune:
        panes = _materialized_panes(rows, ts, item, size_ms, slide_ms, windows, ms)
        counts = pruned_window_counts(panes, item, size_ms, slide_ms, n)
        ranked = top_n_per_group(counts, ["window_start"], [F.col("cnt").desc(), F.col(item).asc()], n)
        return ranked.select("window_start", "window_end", item, "cnt", F.col("rnk").cast("int"))
    panes = pane_sums(rows, ts, slide_ms, size_ms, [item], windows, ms)
    ids = row_numbers(panes.select(item).distinct(), [F.col(item).asc()], ITEM_ID)
    ids_small = fits_broadcast(ids)
    coded = panes.join(F.broadcast(ids) if ids_small else ids, item).drop(item)
    counts = fan_out(coded, [ITEM_ID], size_ms, slide_ms)
    ranked = top_n_per_group(counts, ["window_start"], [F.col("cnt").desc(), F.col(ITEM_ID).asc()], n)
    named = ranked.join(F.broadcast(ids) if ids_small else ids, ITEM_ID)
    return named.select("window_start", "window_end", item, "cnt", F.col("rnk").cast("int"))
