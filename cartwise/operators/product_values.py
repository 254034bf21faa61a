"""Values of single products for tasks that meet products in any order.

A held-out evaluation looks up a random product a hundred times for each test
pair. Moving those rows to their products and back costs far more than the
products themselves, so each task reads the small table of products from shared
storage instead, and the rows stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from ..session import Workspace, arrow_store


def stored_products(products: DataFrame) -> Callable[[], pa.Table]:
    """Write a table of products; the result reads it inside a task, by ascending product id."""
    space = Workspace(products.sparkSession, "products")
    space.write(products, "values")
    uri = space.table_path("values")

    def read() -> pa.Table:
        store, path = arrow_store(uri)
        return pq.read_table(path, filesystem=store).sort_by("product_id")
    return read


def find(products: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted ids among ascending product ids, and which of them are there."""
    at = np.searchsorted(products, wanted)
    return at, products.take(at, mode="clip") == wanted if len(products) else np.zeros(len(wanted), bool)


def with_values(rows: DataFrame, products: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a column of values for each product column: {product column: new column}.

    ``products`` holds (product_id, value) with one row a product; others get null.
    """
    kind = products.schema[1].dataType
    read = stored_products(products.toDF("product_id", "value").dropna(subset=["product_id"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = read()
        ids = table["product_id"].to_numpy()
        values = table["value"].combine_chunks()
        for batch in batches:
            found = []
            for column in columns:
                at, known = find(ids, batch[column].to_numpy(zero_copy_only=False))
                found.append(values.take(pa.array(at, mask=~known)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, *columns.values()])

    schema = StructType([*rows.schema.fields, *[StructField(name, kind) for name in columns.values()]])
    return rows.mapInArrow(run, schema)
