"""Order text-file jobs: strict parsing with quarantine, ranked totals, top-k, first-n,
per-buyer selections and data placement.  Lines are ``id buyer book price``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import layout
from eddy.operators.parse import purchases, purchases_with_status, scorers, scorers_with_status
from eddy.operators.ranking import first_n, ranked_totals, top_k, top_n_per_group
from eddy.sources.tables import read_table

ORDER_COLS = ["file_name", "line_no", "order_id", "buyer", "book", "price"]


def arrival_order() -> list:
    """Arrival order of orders: file name, then line number."""
    return [F.col("file_name").asc(), F.col("line_no").asc()]


def price_order() -> list:
    """Most expensive first; ties by order id, then file and line."""
    return [F.col("price").desc(), F.col("order_id").asc(), F.col("file_name").asc(), F.col("line_no").asc()]

PLACEMENT_PARTITIONS = 8
RANDOM_SEED = 42

# Spend per buyer over the orders view, ranked in the job.  Prices that a decimal holds exactly are
# summed as decimals, so the order of rows does not matter; the rest are summed as doubles.
TOTALS_SQL = """
SELECT buyer, COALESCE(CAST(SUM(exact) AS DOUBLE), 0) + COALESCE(SUM(CASE WHEN exact IS NULL THEN price END), 0) AS total
FROM (SELECT buyer, price, CASE WHEN CAST(TRY_CAST(price AS DECIMAL(24,6)) AS DOUBLE) = price
                                THEN TRY_CAST(price AS DECIMAL(24,6)) END AS exact
      FROM orders)
GROUP BY buyer"""


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases(read_table(spark, data_dir, "purchase_lines"))


def purchase_parse_strict(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed orders from every well-formed line; file name and line number of the others are
    written to ``quarantine/`` under ``out_dir`` (default: a new work-folder run)."""
    from eddy.session import run_dir

    out = out_dir or run_dir(spark, "purchase-orders")
    purchase_quarantine(spark, data_dir).write.parquet(f"{out}/quarantine")
    return orders(spark, data_dir).select(*ORDER_COLS)


def purchase_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that do not parse, with their file name and line number."""
    s = purchases_with_status(read_table(spark, data_dir, "purchase_lines"))
    return s.where(F.col("is_malformed")).select("file_name", "line_no")


def buyer_totals(spark: SparkSession, data_dir: str, view: str = "orders") -> DataFrame:
    """Total spend per buyer through SQL over a named view of the orders, ranked largest first."""
    orders(spark, data_dir).createOrReplaceTempView(view)
    totals = spark.sql(TOTALS_SQL.replace("FROM orders", f"FROM {view}"))
    return ranked_totals(totals, "buyer", F.col("total"))


def purchase_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most expensive orders (ties: order id, then file and line)."""
    best = top_k(orders(spark, data_dir), price_order(), 3)
    return best.select(F.col("rnk").cast("int"), "order_id", "buyer", "book", "price")


def purchase_first_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten orders in file and line order."""
    first = first_n(orders(spark, data_dir), arrival_order(), 10)
    return first.select(F.col("pos").cast("int"), *ORDER_COLS)


def purchase_group_first_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's first two orders in arrival order."""
    g = top_n_per_group(orders(spark, data_dir), ["buyer"], arrival_order(), 2, "pos")
    return g.select("buyer", F.col("pos").cast("int"), "file_name", "line_no", "order_id", "book", "price")


def purchase_group_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's two most expensive orders."""
    g = top_n_per_group(orders(spark, data_dir), ["buyer"], price_order(), 2)
    return g.select("buyer", F.col("rnk").cast("int"), "order_id", "book", "price", "file_name", "line_no")


def purchase_sorted_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders sorted inside each partition by buyer, then price descending; no global order."""
    return layout.sort_within_partitions(orders(spark, data_dir).select(*ORDER_COLS),
                                         [F.col("buyer").asc(), F.col("price").desc()])


def purchase_partition_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per partition when each order goes to partition ``pmod(order_id, 8)``."""
    placed = layout.repartition_custom(orders(spark, data_dir), PLACEMENT_PARTITIONS,
                                       F.pmod("order_id", F.lit(PLACEMENT_PARTITIONS)))
    return layout.rows_per_partition(placed).select(F.col("partition_id").cast("int"),
                                                    F.col("n_rows").cast("bigint"))


def purchase_repartition_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders spread round-robin over 8 partitions, tagged with their partition."""
    return layout.repartition_even(orders(spark, data_dir).select(*ORDER_COLS), PLACEMENT_PARTITIONS)


def purchase_repartition_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders hash-partitioned by buyer: one buyer, one partition."""
    return layout.repartition_hash(orders(spark, data_dir).select(*ORDER_COLS), PLACEMENT_PARTITIONS, ["buyer"])


def purchase_repartition_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in disjoint, ordered price ranges."""
    return layout.repartition_range(orders(spark, data_dir).select(*ORDER_COLS), PLACEMENT_PARTITIONS, ["price"])


def purchase_repartition_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders placed at random (seeded)."""
    return layout.repartition_random(orders(spark, data_dir).select(*ORDER_COLS), PLACEMENT_PARTITIONS, RANDOM_SEED)


def club_goals_ranked(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total goals per club from well-formed player lines, largest first; the malformed lines
    are written to ``quarantine/`` under ``out_dir`` (default: a new work-folder run)."""
    from eddy.session import run_dir

    out = out_dir or run_dir(spark, "club-goals")
    scorer_quarantine(spark, data_dir).write.parquet(f"{out}/quarantine")
    s = scorers(read_table(spark, data_dir, "scorer_lines"))
    ranked = ranked_totals(s, "club", F.col("goals").cast("bigint"), "goals")
    return ranked.select("club", F.col("goals").cast("bigint"), F.col("rnk").cast("int"))


def scorer_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player lines that do not parse."""
    s = scorers_with_status(read_table(spark, data_dir, "scorer_lines"))
    return s.where(F.col("is_malformed")).select("file_name", "line_no")


def purchase_totals_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ranked spend per buyer, computed once and delivered three ways: a ``|``-separated file,
    a declared table ``(buyer STRING, total DOUBLE)`` and the returned frame.

    ``out_dir`` (default: a new folder under the session's work folder) receives
    ``ranked/`` (the written result), ``csv/``, ``table/`` and ``quarantine/``.
    """
    from eddy.session import run_dir
    from eddy.sources.sinks import declare_table, insert_into, write_delimited

    out = out_dir or run_dir(spark, "purchase-totals")
    purchase_quarantine(spark, data_dir).write.parquet(f"{out}/quarantine")
    ranked = buyer_totals(spark, data_dir).select("buyer", F.col("total").cast("double"), F.col("rnk").cast("int"))
    ranked.write.parquet(f"{out}/ranked")
    result = spark.read.parquet(f"{out}/ranked")
    write_delimited(result, f"{out}/csv", sep="|")
    table = f"buyer_totals_{out.rstrip('/').rsplit('-', 1)[-1]}"
    declare_table(spark, table, "buyer STRING, total DOUBLE", f"{out}/table")
    insert_into(result.select("buyer", "total"), table, overwrite=True)
    return result
