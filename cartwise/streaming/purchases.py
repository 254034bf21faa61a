"""The purchase log as a stream: clean lines, interactions, popularity and daily sales.

One streaming query reads purchase-log files as they arrive. Repeated
transaction ids are dropped with Structured Streaming's own de-duplication
state, so a line counts once however many batches and restarts carry it.
Each micro-batch then updates a set of :class:`BatchTable` tables:

* ``clean`` and ``rejected``: the batch's clean and quarantined lines;
* ``pairs``: per (customer, product), the running sum of units, first
  transaction id and line count (newest row per key is current);
* ``customers``: distinct products seen per customer (newest row per key);
* ``popularity``: per product, the change in summed units of eligible
  customers -- the touched pairs of customers already eligible, plus every
  pair of a customer who becomes eligible in this batch, so earlier lines
  count from the start;
* ``day_customers`` and ``daily``: per (day, product), the batch's lines,
  units and customers not seen that day before. A late line adds to the day
  it happened in, however late it arrives; nothing is dropped for lateness.

Every step of a batch reads only earlier batches, and every write replaces
the batch's own folder, so a batch retried after a failure gives the same
tables. Progress (source files read, de-duplication state) lives in the
query's checkpoint folder, so a stopped query resumes where it left off.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

from ..operators import cleaning, interactions as inter
from ..operators.indexing import with_dense_index
from ..sources.tables import PURCHASE_LOG
from .batch_table import BatchTable

PAIR_KEYS = ["customer_id", "product_id"]

CLEAN = StructType([
    StructField("transaction_id", LongType()), StructField("customer_id", LongType()),
    StructField("product_id", LongType()), StructField("purchase_count", DoubleType()),
    StructField("prod_name", StringType()), StructField("prod_cat", StringType()),
    StructField("prod_attr", StringType()), StructField("purchased_at", TimestampType())])
REJECTED = StructType([
    StructField("transaction_id", LongType()), StructField("reason", StringType()),
    StructField("customer_id", DoubleType()), StructField("product_id", LongType())])
PAIRS = StructType([
    StructField("customer_id", LongType()), StructField("product_id", LongType()),
    StructField("purchase_count", DoubleType()), StructField("first_transaction_id", LongType()),
    StructField("n_lines", LongType())])
CUSTOMERS = StructType([StructField("customer_id", LongType()), StructField("n_products", LongType())])
POPULARITY_DELTA = StructType([StructField("product_id", LongType()), StructField("purchase_count", DoubleType())])
DAY_CUSTOMERS = StructType([StructField("product_id", LongType()), StructField("customer_id", LongType()),
                            StructField("day", DateType())])
DAILY_DELTA = StructType([
    StructField("day", DateType()), StructField("product_id", LongType()), StructField("lines", LongType()),
    StructField("units", DoubleType()), StructField("customers", LongType())])


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def purchase_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1000) -> DataFrame:
    """Purchase-log Parquet files arriving in ``source_dir``, read as a stream."""
    return (spark.readStream.schema(PURCHASE_LOG).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))


class PurchaseStreamTables:
    """The tables the purchase stream keeps under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str, min_products: int = inter.MIN_PRODUCTS):
        root = state_dir.rstrip("/")
        self.spark = spark
        self.root = root
        self.min_products = min_products
        self.clean = BatchTable(spark, f"{root}/clean", CLEAN)
        self.rejected = BatchTable(spark, f"{root}/rejected", REJECTED)
        self.pairs = BatchTable(spark, f"{root}/pairs", PAIRS)
        self.customers = BatchTable(spark, f"{root}/customers", CUSTOMERS)
        self.popularity = BatchTable(spark, f"{root}/popularity", POPULARITY_DELTA)
        self.day_customers = BatchTable(spark, f"{root}/day_customers", DAY_CUSTOMERS)
        self.daily = BatchTable(spark, f"{root}/daily", DAILY_DELTA)

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_progress"

    # --- one micro-batch -----------------------------------------------------

    def apply_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of new (never seen) lines into every table."""
        lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.clean.write(cleaning.clean_transactions(lines), batch_id)
            self.rejected.write(cleaning.rejected_lines(lines), batch_id)
        finally:
            lines.unpersist()
        clean = self.clean.batch(batch_id)
        self._update_pairs(clean, batch_id)
        self._update_daily(clean, batch_id)

    def _update_pairs(self, clean: DataFrame, batch_id: int) -> None:
        m = self.min_products
        new = inter.customer_product_pairs(clean)
        old = self.pairs.latest(PAIR_KEYS, before=batch_id, only=new)
        merged = (new.alias("n").join(old.alias("o"), PAIR_KEYS, "left")
                  .select(*PAIR_KEYS,
                          (F.col("n.purchase_count") + F.coalesce(F.col("o.purchase_count"), F.lit(0.0)))
                          .alias("purchase_count"),
                          F.least(F.col("n.first_transaction_id"), F.col("o.first_transaction_id"))
                          .alias("first_transaction_id"),
                          (F.col("n.n_lines") + F.coalesce(F.col("o.n_lines"), F.lit(0))).alias("n_lines"),
                          F.col("o.purchase_count").alias("_old"),
                          F.col("o.n_lines").isNull().alias("_added")))
        merged = merged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.pairs.write(merged, batch_id)
            added = merged.groupBy("customer_id").agg(F.sum(F.col("_added").cast("long")).alias("_added"))
            before = self.customers.latest(["customer_id"], before=batch_id, only=added)
            counts = (added.join(before, "customer_id", "left")
                      .select("customer_id", F.coalesce(F.col("n_products"), F.lit(0)).alias("_before"),
                              (F.coalesce(F.col("n_products"), F.lit(0)) + F.col("_added")).alias("n_products")))
            counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
            self.customers.write(counts, batch_id)
            # Customers eligible before this batch: the change of each touched pair.
            was = counts.filter(F.col("_before") >= m).select("customer_id")
            changed = (merged.join(was, "customer_id", "left_semi")
                       .select("product_id", (F.col("purchase_count") - F.coalesce(F.col("_old"), F.lit(0.0)))
                               .alias("purchase_count")))
            # Customers eligible from this batch on: all their pairs so far.
            now = counts.filter((F.col("_before") < m) & (F.col("n_products") >= m)).select("customer_id")
            joined = (self.pairs.latest(PAIR_KEYS, before=batch_id + 1, only=now, only_on=["customer_id"])
                      .select("product_id", "purchase_count"))
            delta = (changed.unionByName(joined).groupBy("product_id")
                     .agg(F.sum("purchase_count").alias("purchase_count")))
            self.popularity.write(delta, batch_id)
            counts.unpersist()
        finally:
            merged.unpersist()

    def _update_daily(self, clean: DataFrame, batch_id: int) -> None:
        dated = clean.filter(F.col("purchased_at").isNotNull()).withColumn("day", utc_day(F.col("purchased_at")))
        keys = ["day", "product_id"]
        sums = dated.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"),
                                        F.sum(F.coalesce(F.col("purchase_count"), F.lit(0.0))).alias("units"))
        triples = dated.select("day", "product_id", "customer_id").distinct()
        days = [r.day for r in triples.select("day").distinct().collect()]  # calendar days, so few
        seen = self.day_customers.read(before=batch_id).filter(F.col("day").isin(days))
        fresh = triples.join(seen, ["day", "product_id", "customer_id"], "left_anti")
        self.day_customers.write(fresh.sortWithinPartitions("day"), batch_id)
        counted = self.day_customers.batch(batch_id).groupBy(*keys).agg(F.count(F.lit(1)).alias("customers"))
        delta = sums.join(counted, keys, "left").select(*keys, "lines", "units",
                                                        F.coalesce(F.col("customers"), F.lit(0)).alias("customers"))
        self.daily.write(delta, batch_id)

    # --- current state ---------------------------------------------------------

    def clean_lines(self) -> DataFrame:
        return self.clean.read()

    def rejected_lines(self) -> DataFrame:
        return self.rejected.read()

    def eligible_customers(self) -> DataFrame:
        return (self.customers.latest(["customer_id"]).filter(F.col("n_products") >= self.min_products)
                .select("customer_id", "n_products"))

    def interactions(self) -> DataFrame:
        return (self.pairs.latest(PAIR_KEYS).join(self.eligible_customers(), "customer_id", "left_semi")
                .select("customer_id", "product_id", "purchase_count", "first_transaction_id"))

    def product_popularity(self) -> DataFrame:
        sums = self.popularity.read().groupBy("product_id").agg(F.sum("purchase_count").alias("purchase_count"))
        ranked = with_dense_index(sums, [F.col("purchase_count").desc(), F.col("product_id").asc()], "rank", start=1)
        return ranked.select("product_id", "purchase_count", F.col("rank").cast("int").alias("rank"))

    def daily_product_sales(self) -> DataFrame:
        return (self.daily.read().groupBy("day", "product_id")
                .agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"),
                     F.sum("customers").alias("customers")))


def run_purchase_stream(stream: DataFrame, tables: PurchaseStreamTables) -> StreamingQuery:
    """Process every line available now, resuming from saved progress, and stop.

    Returns the finished query (for its progress reports).
    """
    query = (stream.dropDuplicates(["transaction_id"]).writeStream
             .foreachBatch(tables.apply_batch)
             .option("checkpointLocation", tables.checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query
