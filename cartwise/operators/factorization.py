"""The SVD model: a rank-k factorisation of the customer x product train matrix.

Rows are train customers, columns train products, cells the summed strength
and absent cells zero (no centring). The prediction for (customer, product)
is the cell of the best rank-k approximation, sum_i sigma_i u_ci v_pi, and
may be negative.

``truncated_svd`` uses MLlib's distributed ``computeSVD``: each Lanczos step
is one pass over the distributed rows, and only the k x n right factor sits
on the driver. ``randomized_svd`` keeps every factor out of the driver: a random
range finder with power iterations, where only (k+p) x (k+p) matrices are
reduced to the driver and each task reads the small rows of the products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.functions import vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import CoordinateMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from ..functions.hashing import stable_hash
from ..session import Workspace, arrow_store
from .blocked import blocked_top_k
from .indexing import with_dense_index
from .product_values import with_values

MODEL_NAME = "Collaborative Filtering"
RANK = 10
CUSTOMERS = 2000  # rows of the matrix multiplied at once
OUTPUT_ROWS = 50_000


def interaction_matrix(train: DataFrame) -> DataFrame:
    """Coordinates (row_index, col_index, customer_id, product_id, value) of the train matrix."""
    rows = with_dense_index(train.select("customer_id").distinct(), [F.col("customer_id").asc()], "row_index")
    cols = with_dense_index(train.select("product_id").distinct(), [F.col("product_id").asc()], "col_index")
    return (train.join(rows, "customer_id").join(cols, "product_id")
            .select("row_index", "col_index", "customer_id", "product_id",
                    F.col("purchase_count").cast("double").alias("value")))


@dataclass
class Factors:
    """A rank-k factorisation: sigma (descending), customer and product factor tables.

    ``customers``: (customer_id, u array<double>); ``products``:
    (product_id, v array<double>); position i of u and v pairs with sigma[i].
    """
    sigma: list[float]
    customers: DataFrame
    products: DataFrame
    cached_rows: object = None

    def release(self) -> None:
        """Drop the cached matrix rows once both factor tables are materialised."""
        if self.cached_rows is not None:
            self.cached_rows.unpersist(False)
            self.cached_rows = None

    def save(self, path: str) -> None:
        factor_table(self).write.partitionBy("side").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Factors:
        """Factors saved by :meth:`save`, without a new fit."""
        rows = spark.read.parquet(path)

        def side(name: str, key: str, factors: str) -> DataFrame:
            return rows.filter(F.col("side") == name).select(F.col("id").alias(key), F.col("factors").alias(factors))

        return cls(rows.filter(F.col("side") == "sigma").first()["factors"], side("customer", "customer_id", "u"),
                   side("product", "product_id", "v"))

    def scaled_customers(self) -> DataFrame:
        """(customer_id, u * sigma), so a score is a plain dot product with v."""
        s = F.array(*[F.lit(float(x)) for x in self.sigma])
        return self.customers.select("customer_id", F.zip_with("u", s, lambda a, b: a * b).alias("us"))


def _dot(a: str, b: str, width: int) -> Column:
    return sum((F.col(a)[i] * F.col(b)[i] for i in range(width)), F.lit(0.0))


def truncated_svd(matrix: DataFrame, k: int = RANK) -> Factors:
    """Exact top-k singular triplets of the coordinate matrix (MLlib ``computeSVD``)."""
    spark = matrix.sparkSession
    entries = matrix.select(F.col("row_index").cast("long").alias("i"), F.col("col_index").cast("long").alias("j"),
                            F.col("value").cast("double").alias("value"))
    dims = matrix.agg(F.max("row_index"), F.max("col_index")).first()
    n_rows, n_cols = int(dims[0]) + 1, int(dims[1]) + 1
    java_coords = callMLlibFunc("createCoordinateMatrix", entries, n_rows, n_cols)
    rows = CoordinateMatrix(java_coords).toIndexedRowMatrix()
    # Each Lanczos step is one pass over the rows; keep them instead of
    # regrouping the coordinates on every pass.
    java_rows = rows._java_matrix_wrapper._java_model.rows()
    java_rows.persist(spark.sparkContext._jvm.org.apache.spark.storage.StorageLevel.MEMORY_AND_DISK())
    svd = rows.computeSVD(k, computeU=True)
    sigma = [float(x) for x in svd.s.toArray()]
    u_rows = callMLlibFunc("getIndexedRows", svd.U._java_matrix_wrapper._java_model)
    u_rows = MLUtils.convertVectorColumnsToML(u_rows, "vector")
    u = u_rows.select(F.col("index").alias("row_index"), vector_to_array("vector").alias("u"))
    customers = (matrix.select("row_index", "customer_id").distinct().join(u, "row_index")
                 .select("customer_id", "u"))
    v = svd.V.toArray()
    v_rows = spark.createDataFrame([(int(j), [float(x) for x in v[j]]) for j in range(v.shape[0])],
                                   StructType([StructField("col_index", LongType()),
                                               StructField("v", ArrayType(DoubleType()))]))
    products = (matrix.select("col_index", "product_id").distinct().join(v_rows, "col_index")
                .select("product_id", "v"))
    return Factors(sigma, customers, products, cached_rows=java_rows)


def _uniform(*keys):
    """A repeatable value in [-1, 1) from a hash of the keys."""
    return stable_hash(*keys).cast("double") / F.lit(float(2 ** 59)) - F.lit(1.0)


def _columns(width: int) -> list[str]:
    return [f"c{j}" for j in range(width)]


def _small_rows(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    return np.column_stack([rows[name].to_numpy() for name in _columns(width)])


def _keyed(keys: pa.Array, values: np.ndarray, key: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([keys, *map(pa.array, values.T)], names=[key, *_columns(values.shape[1])])


def _schema(key: str, width: int) -> str:
    return ", ".join([f"{key} long", *[f"{name} double" for name in _columns(width)]])


def _gram(tall: DataFrame, m: np.ndarray) -> np.ndarray:
    """(X m)^T (X m) for a table X of few columns; each task sends its width x width share to the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((m.shape[1], m.shape[1]))
        for batch in batches:
            part = _small_rows(batch, len(m)) @ m
            total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["gram"])

    shares = [r.gram for r in tall.mapInArrow(run, "gram array<double>").collect()]
    return np.sum(shares, axis=0).reshape(m.shape[1], m.shape[1]) if shares else np.zeros((m.shape[1], m.shape[1]))


def _orthonormalizer(tall: DataFrame, width: int) -> np.ndarray:
    """The small matrix m that makes the columns of X m orthonormal (CholeskyQR2)."""
    m = np.eye(width)
    for _ in range(2):
        g = _gram(tall, m)
        m = m @ np.linalg.inv(np.linalg.cholesky(g + np.eye(width) * 1e-12 * max(np.trace(g), 1.0)).T)
    return m


def _times_small(tall: DataFrame, key: str, m: np.ndarray, name: str) -> DataFrame:
    """(key, row of X m as an array)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _keyed(batch[key], _small_rows(batch, len(m)) @ m, key)

    return tall.mapInArrow(run, _schema(key, m.shape[1])).select(key, F.array(*_columns(m.shape[1])).alias(name))


def _multiply(rows: DataFrame, right: str, m: np.ndarray, back: bool) -> DataFrame:
    """A X m by customer, or A^T A X m by column, for a table X (col_index, c0, ...) stored at ``right``.

    ``rows`` holds each customer's cells of A. A task reads X, which has a short
    row for each product, so cells are never moved.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = arrow_store(right)
        table = pq.read_table(path, filesystem=store)
        x = np.empty((len(table), m.shape[1]))
        x[table["col_index"].to_numpy()] = _small_rows(table, len(m)) @ m
        del table
        total, met = (np.zeros_like(x), np.zeros(len(x), bool)) if back else (None, None)
        for whole in batches:
            for first in range(0, len(whole), CUSTOMERS):
                batch = whole.slice(first, CUSTOMERS)
                n = batch["cols"].value_lengths().to_numpy()
                col, value = batch["cols"].flatten().to_numpy(), batch["values"].flatten().to_numpy()[:, None]
                y = np.add.reduceat(value * x[col], np.cumsum(n) - n)
                if not back:
                    yield _keyed(batch["customer_id"], y, "customer_id")
                    continue
                order = np.argsort(col)
                cols, start = np.unique(col[order], return_index=True)
                total[cols] += np.add.reduceat(value[order] * y[np.repeat(np.arange(len(n)), n)[order]], start)
                met[cols] = True
        if back:
            cols = np.flatnonzero(met)
            for first in range(0, len(cols), OUTPUT_ROWS):
                part = cols[first:first + OUTPUT_ROWS]
                yield _keyed(pa.array(part), total[part], "col_index")

    key = "col_index" if back else "customer_id"
    product = rows.mapInArrow(run, _schema(key, m.shape[1]))
    return product.groupBy(key).agg(*[F.sum(name).alias(name) for name in _columns(m.shape[1])]) if back else product


def randomized_svd(matrix: DataFrame, k: int = RANK, oversample: int = 10, power_iters: int = 4,
                   seed: int = 7) -> Factors:
    """Approximate top-k SVD by a randomized range finder (Halko, Martinsson and Tropp, 2011).

    Y = (A A^T)^q A Omega with Omega random (n x (k + p)); Q = orth(Y);
    B = Q^T A is small in one dimension, and its SVD gives the factors.

    Each power iteration is one pass over the customers, which applies A^T A.
    """
    width = k + oversample
    space = Workspace(matrix.sparkSession, "randomized-svd")
    cells = F.collect_list(F.struct("col_index", "value"))
    rows = space.write(matrix.groupBy("customer_id").agg(cells.alias("_c")).select(
        "customer_id", F.col("_c.col_index").alias("cols"), F.col("_c.value").alias("values")), "rows")
    draws = [_uniform(F.lit(seed), F.col("col_index"), F.lit(j)).alias(name) for j, name in enumerate(_columns(width))]
    space.write(matrix.select("col_index").distinct().select("col_index", *draws), "x0")
    m = np.eye(width)
    for i in range(power_iters):
        x = space.write(_multiply(rows, space.table_path(f"x{i}"), m, back=True), f"x{i + 1}")
        m = _orthonormalizer(x, width)
    last = space.table_path(f"x{power_iters}")
    y = space.write(_multiply(rows, last, m, back=False), "y")       # Q = Y R^-1
    bt = space.write(_multiply(rows, last, m, back=True), "bt")      # B^T = A^T Y R^-1
    r_inverse = _orthonormalizer(y, width)
    evals, evecs = np.linalg.eigh(_gram(bt, r_inverse))              # B B^T, width x width
    order = np.argsort(evals)[::-1][:k]
    sig = np.sqrt(np.clip(evals[order], 0.0, None))
    u_small = evecs[:, order]                           # width x k
    keep = sig > sig[0] * 1e-12 if len(sig) else sig > 0
    sig, u_small = sig[keep], r_inverse @ u_small[:, keep]
    ids = matrix.select("col_index", "product_id").distinct()
    customers = _times_small(y, "customer_id", u_small, "u")           # U = Q U~
    products = _times_small(bt, "col_index", u_small / sig, "v").join(ids, "col_index").select("product_id", "v")  # V = B^T U~ / sigma
    return Factors([float(x) for x in sig], customers, products)


def singular_values(factors: Factors) -> DataFrame:
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(factors.sigma)], "i int, sigma double")


def factor_table(factors: Factors) -> DataFrame:
    """One table of the factorisation: side 'sigma' (id null), 'customer' or 'product'."""
    spark = factors.customers.sparkSession
    sig = spark.createDataFrame([("sigma", None, [float(x) for x in factors.sigma])],
                                "side string, id long, factors array<double>")
    cust = factors.customers.select(F.lit("customer").alias("side"), F.col("customer_id").alias("id"),
                                    F.col("u").alias("factors"))
    prod = factors.products.select(F.lit("product").alias("side"), F.col("product_id").alias("id"),
                                   F.col("v").alias("factors"))
    return sig.unionByName(cust).unionByName(prod)


def svd_scores(factors: Factors, pairs: DataFrame) -> DataFrame:
    """(customer_id, product_id, score) for the distinct pairs whose customer and product are factored."""
    # Rows are moved once, to their customer; that also brings equal pairs together.
    distinct = pairs.select("customer_id", "product_id").repartition("customer_id").distinct()
    known = distinct.join(factors.scaled_customers().hint("shuffle_hash"), "customer_id")
    scored = with_values(known, factors.products.select("product_id", "v"), {"product_id": "v"}).filter(F.col("v").isNotNull())
    return scored.select("customer_id", "product_id", _dot("us", "v", len(factors.sigma)).alias("score"))


def score_candidates(factors: Factors, candidates: DataFrame) -> DataFrame:
    """Add ``score``, and the test product's as ``test_score``, to (customer_id, test_product_id, candidate_id, ...).

    Customers and products outside the train matrix get null.
    """
    width = len(factors.sigma)
    known = candidates.join(factors.scaled_customers().hint("shuffle_hash"), "customer_id", "left")
    found = with_values(known, factors.products.select("product_id", "v"), {"candidate_id": "_v", "test_product_id": "_test_v"})
    return found.select(*candidates.columns, _dot("us", "_v", width).alias("score"), _dot("us", "_test_v", width).alias("test_score"))


def _left_rows(df: DataFrame, key: str, width: int) -> DataFrame:
    return df.select(F.col(key).alias("_lk"), F.sequence(F.lit(0), F.lit(width - 1)).alias("_idx"),
                     F.col("us").alias("_val"))


def _right_rows(factors: Factors, width: int) -> DataFrame:
    return factors.products.select(F.col("product_id").alias("_rk"),
                                   F.sequence(F.lit(0), F.lit(width - 1)).alias("_idx"), F.col("v").alias("_val"))


def recommend_unbought(factors: Factors, interactions: DataFrame, topn: int = 10) -> DataFrame:
    """Top ``topn`` scored train products per train customer, skipping all its interactions."""
    width = len(factors.sigma)
    left = _left_rows(factors.scaled_customers(), "customer_id", width)
    exclude = interactions.select(F.col("customer_id").alias("_lk"), F.col("product_id").alias("_rk"))
    top = blocked_top_k(left, _right_rows(factors, width), width, topn, exclude=exclude)
    return top.select(F.col("_lk").alias("customer_id"), "rank", F.col("_rk").alias("product_id"), "score")


def recommend_svd(factors: Factors, requests: DataFrame) -> DataFrame:
    """Answer valid requests: top-n scored train products outside each ignore list."""
    width = len(factors.sigma)
    asked = requests.filter(F.col("topn") > 0).join(factors.scaled_customers(), "customer_id")
    left = asked.select(F.col("request_id").alias("_lk"), F.sequence(F.lit(0), F.lit(width - 1)).alias("_idx"),
                        F.col("us").alias("_val"), F.col("topn").cast("int").alias("_k"))
    exclude = asked.select(F.col("request_id").alias("_lk"), F.explode("ignore_products").alias("_rk"))
    top = blocked_top_k(left, _right_rows(factors, width), width, None, exclude=exclude)
    owners = requests.select(F.col("request_id").alias("_lk"), "customer_id")
    return (top.join(owners, "_lk")
            .select(F.col("_lk").alias("request_id"), "customer_id", "rank", F.col("_rk").alias("product_id"),
                    "score"))
