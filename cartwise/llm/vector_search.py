"""Exact top-k search by inner product over an impact-ordered index.

Vectors of whole numbers lie in blocks. A block's postings (vector, dimension,
value) form segments by impact, the value rounded to one of a few levels. A
search takes segments from the highest impact down, adding what each gives to
every score. What the rest can still add is bounded by the next level, so it
stops as soon as no vector outside the possible members can reach the best k,
and only those members are scored exactly.

Vectors that are null, or hold a null or a value that is not finite, take no
part. Shorter vectors count as padded with zeros. Ties go to the smaller id; a
repeated id counts once for each of its rows. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.session import Workspace

LEVEL_STEP = 8  # values whose size falls in one step share an impact level
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024
RESULT = "query_id long, vec_id long, score long"


def quantised(vector: str, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null where the vector takes no part."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall(numbers, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(sound, F.transform(numbers, lambda x: F.floor(x * scale)))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    counts = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), counts.max(initial=0)))
    out[np.arange(out.shape[1]) < counts[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _segments(ids: np.ndarray, matrix: np.ndarray) -> dict:
    """Postings ordered by falling impact, with the place where each level starts."""
    row, dim = np.nonzero(matrix)
    value = matrix[row, dim]
    level = -(-np.abs(value) // LEVEL_STEP)
    order = np.argsort(-level, kind="stable")
    levels, starts = np.unique(-level[order], return_index=True) if len(row) else (np.zeros(1), np.zeros(1, int))
    return {"ids": ids.astype("<i8").tobytes(), "width": matrix.shape[1], "levels": (-levels * LEVEL_STEP).tolist(),
            "starts": starts.tolist(), "rows": row[order].astype("<i4").tobytes(), "dims": dim[order].astype("<i4").tobytes(),
            "values": value[order].astype("<f8").tobytes()}


SEGMENTS = "block long, ids binary, width int, levels array<double>, starts array<long>, rows binary, dims binary, values binary"
SCHEMA = pa.schema({"block": pa.int64(), "ids": pa.binary(), "width": pa.int32(), "levels": pa.list_(pa.float64()),
                    "starts": pa.list_(pa.int64()), "rows": pa.binary(), "dims": pa.binary(), "values": pa.binary()})


def build_index(vectors: DataFrame, block: int = BLOCK_VECTORS) -> DataFrame:
    """One row of segments for each block of (vec_id, vector) rows."""

    def index(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id").combine_chunks()
        segments = _segments(table["vec_id"].to_numpy(), _matrix(table["vector"].combine_chunks()))
        return pa.Table.from_pylist([{"block": key[0].as_py(), **segments}], schema=SCHEMA)

    blocks = -(-vectors.count() // block) or 1
    spread = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)))
    return spread.groupBy("block").applyInArrow(index, SEGMENTS)


def search_block(block: dict, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, ...]]:
    """The best k of one block for each query: (query ids, vector ids, scores)."""
    ids = np.frombuffer(block["ids"], "<i8")
    rows, dims, values = (np.frombuffer(block[n], t) for n, t in (("rows", "<i4"), ("dims", "<i4"), ("values", "<f8")))
    width = max(block["width"], queries.shape[1])
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    known = np.zeros((len(ids), width))
    scores = np.zeros((len(queries), len(ids)))
    own = query_ids[:, None] == ids
    weight = np.abs(queries).sum(axis=1)
    left = np.arange(len(queries))  # queries without proof yet
    last = len(ids) - min(k, len(ids))  # where the k-th best score sorts
    found = []
    starts = [*block["starts"], len(rows)]
    for at, end in enumerate(starts[1:]):
        part = slice(starts[at], end)
        segment = np.zeros_like(known)
        segment[rows[part], dims[part]] = values[part]
        known += segment
        scores[left] += queries[left] @ segment.T
        bound = block["levels"][at + 1] * weight[left] if end < len(rows) else np.zeros(len(left))
        now = np.where(own[left], -np.inf, scores[left])
        floor = np.partition(now, last, axis=1)[:, last]
        possible = now >= (floor - 2 * bound)[:, None]
        proven = (possible.sum(axis=1) <= 4 * k) | (end == len(rows))
        found += [(left[q], np.flatnonzero(possible[q] & ~own[left[q]])) for q in np.flatnonzero(proven)]
        left = left[~proven]
        if not len(left):
            break
    known[rows, dims] = values
    out = []
    for q, members in found:
        exact = known[members] @ queries[q]
        best = np.lexsort((ids[members], -exact))[:k]
        out.append((np.full(len(best), query_ids[q]), ids[members[best]], exact[best].astype(np.int64)))
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of the k best vectors for each query, other than the query's own id.

    Both take (vec_id, vector) with whole-number components. Queries are cut
    into blocks; each meets every index block once, and k rows for each query
    leave a pair of blocks.
    """
    space = Workspace(vectors.sparkSession, "vector-search")
    vectors = vectors.where("vec_id is not null and vector is not null")
    queries = queries.where("vec_id is not null and vector is not null")
    index = space.write(build_index(vectors), "index")
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    asked = (queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("part"))
             .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries")))  # BLOCK_QUERIES rows on average
    pairs = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(asked, "part")

    def search(table: pa.Table) -> pa.Table:
        asked = table["queries"].combine_chunks().flatten()
        block = table.drop_columns(["queries", "part"]).to_pylist()[0]
        results = search_block(block, asked.field("vec_id").to_numpy(), _matrix(asked.field("vector")), k)
        return pa.table([np.concatenate(c) for c in zip(*results)], names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # One pair of blocks is one group, so a task holds no more than that at a time.
    found = pairs.repartition("part", "block").groupBy("part", "block").applyInArrow(search, RESULT)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
