"""Items that the same users chose: co-occurrence counts and the top companions of each item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators.ranking import top_n_per_group
from eddy.session import work_dir

#: Items of one user that are paired up in one go.
BLOCK_ITEMS = 256
#: Groups of items at most.  Each group more shuffles every item once more, but leaves fewer pairs to a task.
MAX_GROUPS = 8


def companions(rows: DataFrame, user: str, item: str, n: int) -> DataFrame:
    """item, companion, n_users, rnk: the ``n`` other items that most users of an item also have.

    Every user counts once per pair, ties go to the smaller companion, and NULLs are ignored.

    Items are hashed into groups, and any two groups make a tile.  A task gets the items of one tile from all
    users, or from a share of them when the session has many more partitions than there are tiles.  So lists of
    items are shuffled instead of their pairs, and equal pairs meet in few tasks.  The items of a user are dealt
    into blocks within the groups, so the pairs of a very active user are counted by many tasks.
    """
    work_dir(rows.sparkSession)
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = next(g for g in range(1, MAX_GROUPS + 1) if g == MAX_GROUPS or g * (g + 1) // 2 >= tasks)
    n_tiles = groups * (groups + 1) // 2
    shares = max(1, tasks // n_tiles)

    owned = rows.select(F.col(user).alias("_user"), F.col(item).alias("_item")).dropna().distinct().checkpoint()
    sizes = owned.groupBy("_user").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    n_blocks = F.ceil(F.col("_n") / (BLOCK_ITEMS * groups)) * groups
    blocks = owned.join(sizes, "_user").groupBy("_user", F.pmod(F.xxhash64("_item"), n_blocks).cast("int").alias("_block")).agg(
        F.collect_list("_item").alias("_items"))

    left = blocks.select("_user", F.col("_block").alias("_i"), F.col("_items").alias("_a"))
    right = blocks.select("_user", F.col("_block").alias("_j"), F.col("_items").alias("_b"))
    # A block belongs to the group of its number modulo the groups.  Tiles count from 0: (0, 0), (0, 1), (1, 1), (0, 2) ...
    low, high = (f(F.col("_i") % groups, F.col("_j") % groups) for f in (F.least, F.greatest))
    task = (high * (high + 1) / 2 + low) * shares + F.pmod(F.xxhash64("_user"), F.lit(shares))
    tiles = (left.join(right, "_user").where("_i < _j OR (_i = _j AND size(_a) > 1)")
             .select(task.cast("int").alias("_task"), (F.col("_i") < F.col("_j")).alias("_apart"), "_a", "_b")
             .repartitionById(n_tiles * shares, "_task"))
    pairs = (tiles.select("_task", "_apart", F.explode("_a").alias("_a"), "_b").select("_task", "_apart", "_a", F.explode("_b").alias("_b"))
             .where("_a < _b OR (_apart AND _a > _b)"))
    # With the items of all users, a task has every row of its pairs: grouping by task too saves their shuffle.
    whole = ["_task"] if shares == 1 else []
    counts = pairs.groupBy(*whole, F.least("_a", "_b").alias("_a"), F.greatest("_a", "_b").alias("_b")).agg(F.count(F.lit(1)).alias("n_users"))
    both = counts.select(F.explode(F.array(F.struct(F.col("_a").alias("x"), F.col("_b").alias("y")),
                                           F.struct(F.col("_b").alias("x"), F.col("_a").alias("y")))).alias("_p"), "n_users")
    named = both.select(F.col("_p.x").alias(item), F.col("_p.y").alias("companion"), "n_users")
    ranked = top_n_per_group(named, [item], [F.col("n_users").desc(), F.col("companion").asc()], n)
    return ranked.select(item, "companion", "n_users", F.col("rnk").cast("int"))
