"""Unbought products, seeded negative samples and evaluation candidates.

A task takes whole customers: what one bought, and the held-out products to find
negatives for. It reads the catalog's product ids from shared storage, so the
lists that it makes, which are far longer than its input, are never shuffled,
sorted or stored.

Negatives for a held-out pair (c, p) are the first ``size`` distinct products
among the draws H(p, j) mod P, j = 0, 1, ..., that c never bought, where the P
catalog products are numbered from 0 by product id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import stable_hashes_py
from .product_values import find, stored_products

SAMPLE_SIZE = 100
HELD_OUT = 1000  # test pairs of one customer that a task takes at once
OUTPUT_IDS = 250_000  # product ids in one batch of lists


def _spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows are few bytes but long lists each, so their size must not decide the number of tasks."""
    spark = rows.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return rows.repartition(tasks, *keys)


def _bought_numbers(catalog: np.ndarray, bought: list[int] | None) -> np.ndarray:
    at, known = find(catalog, np.array(bought or [], np.int64))
    return np.unique(at[known])


def _lists(rows: Iterator[tuple[tuple[int, ...], np.ndarray]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Batches of rows, each some ids and a list of product ids."""
    keys, lists, n = [], [], 0

    def batch() -> pa.RecordBatch:
        ends = np.cumsum([0] + [len(ids) for ids in lists])
        column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(lists), pa.int64()))
        return pa.RecordBatch.from_arrays([*[pa.array(key, pa.int64()) for key in zip(*keys)], column], names=names)

    for key, ids in rows:
        keys.append(key)
        lists.append(ids)
        n += len(ids)
        if n >= OUTPUT_IDS:
            yield batch()
            keys, lists, n = [], [], 0
    if keys:
        yield batch()


def unpurchased_products(customers: DataFrame, catalog: DataFrame, interactions: DataFrame) -> DataFrame:
    """(customer_id, product_id) for catalog products each given customer never bought.

    Customers without interactions give no rows.
    """
    read = stored_products(catalog.select("product_id"))
    baskets = (interactions.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
               .groupBy("customer_id").agg(F.collect_list("product_id").alias("bought")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = read()["product_id"].to_numpy()
        yield from _lists((((row["customer_id"],), np.delete(products, _bought_numbers(products, row["bought"])))
                           for batch in batches for row in batch.to_pylist()), ["customer_id", "unbought"])

    lists = _spread(baskets, "customer_id").mapInArrow(run, "customer_id long, unbought array<long>")
    return lists.select("customer_id", F.explode("unbought").alias("product_id"))


def first_unbought(product_id: int, bought: set[int], n_products: int, size: int) -> list[int]:
    """Catalog numbers of the first ``size`` distinct draws for a held-out product that were not bought."""
    kept: dict[int, None] = {}  # in the order of first draws
    start, step = 0, size + size // 10
    while len(kept) < size:
        for number in (stable_hashes_py(product_id, start, start + step) % n_products).tolist():
            if number not in bought:
                kept[number] = None
        start += step
    return list(islice(kept, size))


def negative_samples(test: DataFrame, interactions: DataFrame, catalog: DataFrame,
                     size: int = SAMPLE_SIZE) -> DataFrame:
    """(customer_id, product_id, negative_id, sample_rank) for each held-out pair.

    A customer with fewer than ``size`` unbought products gets all of them, by
    ascending product id.
    """
    read = stored_products(catalog.select("product_id"))
    baskets = interactions.groupBy("customer_id").agg(F.collect_list("product_id").alias("bought"))
    held_out = (test.select("customer_id", "product_id").distinct()
                .groupBy("customer_id").agg(F.collect_list("product_id").alias("held_out")))
    parts = F.explode(F.sequence(F.lit(1), F.size("held_out"), F.lit(HELD_OUT))).alias("_part")
    asked = (held_out.join(baskets, "customer_id", "left").select("customer_id", "bought", "held_out", parts)
             .withColumn("held_out", F.slice("held_out", F.col("_part"), HELD_OUT)))

    def drawn(products: np.ndarray, row: dict) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        numbers = _bought_numbers(products, row["bought"])
        if len(products) - len(numbers) < size:
            pool = np.delete(products, numbers)
            yield from (((row["customer_id"], product), pool) for product in row["held_out"])
            return
        bought = set(numbers.tolist())
        for product in row["held_out"]:
            yield (row["customer_id"], product), products[first_unbought(product, bought, len(products), size)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = read()["product_id"].to_numpy()
        yield from _lists((found for batch in batches for row in batch.to_pylist() for found in drawn(products, row)),
                          ["customer_id", "product_id", "negatives"])

    lists = _spread(asked, "customer_id", "_part").mapInArrow(run, "customer_id long, product_id long, negatives array<long>")
    return (lists.select("customer_id", "product_id", F.posexplode("negatives").alias("_at", "negative_id"))
            .select("customer_id", "product_id", "negative_id", (F.col("_at") + 1).cast("int").alias("sample_rank")))


def eval_candidates(test: DataFrame, negatives: DataFrame) -> DataFrame:
    """The held-out product (is_test) and its negatives, per test pair."""
    positives = test.select("customer_id", F.col("product_id").alias("test_product_id"),
                            F.col("product_id").alias("candidate_id"), F.lit(True).alias("is_test"))
    negs = negatives.select("customer_id", F.col("product_id").alias("test_product_id"),
                            F.col("negative_id").alias("candidate_id"), F.lit(False).alias("is_test"))
    return positives.unionByName(negs)
