"""Book table jobs: a typed table created and loaded from the catalog, then read back with
pushed predicates and in parallel splits; stock value per author.

The table is a Spark SQL table stored as parquet in the work folder, so predicates reach the
scan (``PushedFilters``) and splits read only their own ranges.  ``eddy.sources.jdbc`` offers
the same operations against a database over JDBC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.scan import row_numbers
from eddy.session import run_dir
from eddy.sources.sinks import declare_table
from eddy.sources.tables import read_table

BOOK_COLUMNS = "book_id BIGINT NOT NULL, title STRING, author STRING, price DOUBLE, qty INT"
BOOK_COLS = ["book_id", "title", "author", "price", "qty"]
ID_RANGES = [(1, 20100), (20051, 99999999), (100000000, 9999999999999)]
QTY_VALUES = list(range(10))


def load_book_table(spark: SparkSession, data_dir: str, name: str | None = None,
                    location: str | None = None) -> str:
    """Create the typed book table (if missing) and replace its rows with the catalog's.

    Returns the table name.  A rerun overwrites the rows instead of adding them again.
    """
    where = location or run_dir(spark, "book-table")
    table = name or f"book_table_{where.rstrip('/').rsplit('-', 1)[-1]}"
    declare_table(spark, table, BOOK_COLUMNS, where)
    catalog = read_table(spark, data_dir, "book_catalog").select(*BOOK_COLS)
    catalog.write.insertInto(table, overwrite=True)
    return table


def book_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The book table read back after creating and loading it."""
    return spark.table(load_book_table(spark, data_dir)).select(*BOOK_COLS)


def book_scan_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books with negative quantity; the predicate is evaluated in the table scan."""
    return spark.table(load_book_table(spark, data_dir)).where(F.col("qty") < 0).select(*BOOK_COLS)


def scan_splits(table: DataFrame, predicates: list, split_numbers: list[int]) -> DataFrame:
    """Rows per split predicate, tagged with the split number; a row matching two overlapping
    predicates appears once per split.

    One scan serves every split: the combined predicate reaches the parquet reader, and each
    matching row is expanded into the splits it belongs to.
    """
    tags = F.filter(F.array(*[F.when(p, F.lit(n)) for p, n in zip(predicates, split_numbers)]),
                    lambda x: x.isNotNull())
    any_split = predicates[0]
    for p in predicates[1:]:
        any_split = any_split | p
    return table.where(any_split).select(F.explode(tags).alias("split_no"), *BOOK_COLS)


def book_scan_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books by inclusive id range, one split per range."""
    t = spark.table(load_book_table(spark, data_dir))
    preds = [F.col("book_id").between(lo, hi) for lo, hi in ID_RANGES]
    return scan_splits(t, preds, list(range(1, len(ID_RANGES) + 1)))


def book_scan_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books by quantity value, one split per listed value."""
    t = spark.table(load_book_table(spark, data_dir))
    return scan_splits(t, [F.col("qty") == v for v in QTY_VALUES], QTY_VALUES)


def author_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author (NULL authors together): book count and summed price x qty, ranked by value
    (largest first, no value last), ties by author (NULL last)."""
    b = read_table(spark, data_dir, "book_catalog")
    # Exact decimals where they hold the price, doubles for the rest.
    exact = F.col("price").try_cast("decimal(24,6)")
    fits = exact.cast("double") == F.col("price")
    decimals = F.sum(F.when(fits, exact * F.col("qty"))).cast("double")
    doubles = F.sum(F.when(~F.coalesce(fits, F.lit(False)), F.col("price") * F.col("qty"))).cast("double")
    per_author = b.groupBy("author").agg(F.count(F.lit(1)).alias("n_books"),
                                         F.coalesce(decimals + doubles, decimals, doubles).alias("stock_value"))
    ranked = row_numbers(per_author, [F.col("stock_value").desc_nulls_last(), F.col("author").asc_nulls_last()])
    return ranked.select("author", "n_books", "stock_value", F.col("rnk").cast("int"))
