"""Near-duplicates by Jaccard similarity of word shingles, over R-trees of count vectors.

A document is the set of its runs of five words (lower case). The set's tokens
are hashed into ``GROUPS`` groups, and the group counts make it a point. Two
sets share at most the sum of the smaller count in every group, and an R-tree
node bounds that for all its points by its largest counts, so most pairs fall
away without a look at the sets. Pairs that are left are verified exactly.

One tree over all points would meet every leaf with every other, so points are
first dealt to many small trees by min-hash keys: a pair at the threshold misses
all ``KEYS`` of them with probability below 1e-7, a closer pair less.

Links, not pairs, are what counts. Documents with equal sets are one point.
Those that share keys are first compared with a few fixed partners each; trees
then search only for links between documents that are not connected yet. A
group of n copies therefore costs about n comparisons.

Documents without words have no shingles and no links. Rows with the same
doc_id are one document, whose set is that of the first such row by hash; rows
without a doc_id are told apart by their text. Extra columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.components import connected
from cartwise.llm.substring_dedup import document_order
from cartwise.llm.words import hashed_blocks, mix, runs
from cartwise.session import Workspace

SHINGLE = 5
PERCENT = 80
GROUPS = 256
KEYS, ROWS = 24, 3  # min-hash keys of a document, and least values in each
TREE_POINTS = 2048  # points that meet in one task at most
LEAF = 16
_SEEDS = np.random.default_rng(11).integers(0, 2**62, KEYS * ROWS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first document, distinct shingles by document, where each document's start) of blocks of documents."""
    for first, words, docs in hashed_blocks(texts, lower=True):
        counts = np.diff(docs)
        doc = np.repeat(np.arange(len(counts)), counts)
        full = runs(words, SHINGLE)
        inside = np.flatnonzero(doc[: len(full)] == doc[SHINGLE - 1 :][: len(full)])
        shingles, owner = [full[inside]], [doc[inside]]
        for size in range(1, SHINGLE):  # a shorter text is one shingle
            short = np.flatnonzero(counts == size)
            if len(short):
                shingles.append(mix(runs(words, size)[docs[short]] + np.uint64(size)))
                owner.append(short)
        shingles, owner = np.concatenate(shingles), np.concatenate(owner)
        order = np.lexsort((shingles, owner))
        shingles, owner = shingles[order], owner[order]
        new = np.append(True, (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1]))[: len(shingles)]
        shingles, owner = shingles[new], owner[new]
        yield first, shingles, np.searchsorted(owner, np.arange(len(counts) + 1))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """id, shingle count, hash of the whole set and min-hash keys of each document."""
    for batch in batches:
        ids = batch.column(0)
        for first, tokens, at in shingle_sets(batch.column(1)):
            counts = np.diff(at)
            full = np.flatnonzero(counts)
            whole = np.zeros(len(counts), np.uint64)
            keys = np.zeros((len(counts), KEYS), np.uint64)
            if len(full):
                whole[full] = mix(np.add.reduceat(mix(tokens), at[full]))
                for k, seed in enumerate(_SEEDS):
                    mixed = tokens * seed
                    least = np.minimum.reduceat(mixed ^ (mixed >> np.uint64(31)), at[full])
                    keys[full, k // ROWS] = mix(keys[full, k // ROWS] + least + np.uint64(k))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1, dtype=np.int32) * KEYS),
                                             pa.array(keys.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays([ids.slice(first, len(counts)), pa.array(counts), pa.array(whole.view(np.int64)),
                                              lists], names=["id", "n", "whole", "keys"])


def _points(texts: pa.Array) -> pa.Array:
    """Group counts of each document's shingles as 32-bit integers."""
    out = []
    for _, tokens, at in shingle_sets(texts):
        cell = np.repeat(np.arange(len(at) - 1), np.diff(at)) * GROUPS + (tokens % np.uint64(GROUPS)).astype(np.int64)
        counts = np.bincount(cell, minlength=(len(at) - 1) * GROUPS).astype("<i4")
        out += [row.tobytes() for row in counts.reshape(-1, GROUPS)]
    return pa.array(out, pa.binary())


def _similar(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether 100 * shared >= PERCENT * united shingles, for each pair of texts."""
    n = len(a)
    hits = np.zeros(n, bool)
    step = 256
    for at in range(0, n, step):
        sets = [[tokens[i:j] for _, tokens, ends in shingle_sets(side.slice(at, step)) for i, j in zip(ends[:-1], ends[1:])]
                for side in (a, b)]
        for k, (x, y) in enumerate(zip(*sets)):
            if 100 * min(len(x), len(y)) >= PERCENT * max(len(x), len(y)) > 0:
                shared = len(x) + len(y) - len(np.union1d(x, y))
                hits[at + k] = 100 * shared >= PERCENT * (len(x) + len(y) - shared)
    return pa.array(hits)


def may_link(points: np.ndarray, sizes: np.ndarray, others: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Whether the summed minima leave room for a link; for nodes, largest counts and smallest sizes."""
    shared = np.minimum(points, others).sum(axis=-1)
    return (100 + PERCENT) * shared >= PERCENT * (sizes + other_sizes)


class Tree:
    """An R-tree loaded in order: leaves of LEAF points, under nodes of LEAF children each."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.levels = [(points, sizes)]
        while len(self.levels[-1][0]) > LEAF:
            high, low = self.levels[-1]
            cuts = np.arange(0, len(high), LEAF)
            self.levels.append((np.maximum.reduceat(high, cuts), np.minimum.reduceat(low, cuts)))

    def pairs(self, other: Tree, apart) -> tuple[np.ndarray, np.ndarray]:
        """Points of both trees that may link, going down only where the nodes' bounds allow it."""
        depth = min(len(self.levels), len(other.levels)) - 1
        x, y = (v.reshape(-1) for v in np.meshgrid(*(np.arange(len(t.levels[depth][0])) for t in (self, other)), indexing="ij"))
        for level in range(depth, -1, -1):
            (a, a_size), (b, b_size) = self.levels[level], other.levels[level]
            if level == 0:
                keep = apart(x, y)
                x, y = x[keep], y[keep]
            keep = np.zeros(len(x), bool)
            for at in range(0, len(x), 8192):
                i, j = x[at : at + 8192], y[at : at + 8192]
                keep[at : at + 8192] = may_link(a[i], a_size[i], b[j], b_size[j])
            x, y = x[keep], y[keep]
            if level:
                below = [len(t.levels[level - 1][0]) for t in (self, other)]
                i, j = (v.reshape(-1) for v in np.meshgrid(np.arange(LEAF), np.arange(LEAF), indexing="ij"))
                x, y = (x[:, None] * LEAF + i).reshape(-1), (y[:, None] * LEAF + j).reshape(-1)
                inside = (x < below[0]) & (y < below[1])
                x, y = x[inside], y[inside]
        return x, y


def _search(table: pa.Table) -> pa.Table:
    """Pairs of one block that may link and aren't connected yet."""
    table = table.sort_by([("component", "ascending"), ("n", "ascending"), ("id", "ascending")]).combine_chunks()
    side = table["side"].to_numpy()
    parts = []
    for k in (0, 1):
        own = table.filter(pa.array(side == k)) if side.any() else table
        points = np.frombuffer(b"".join(own["point"].to_pylist()), "<i4").reshape(-1, GROUPS)
        parts.append((own["id"].to_numpy(), own["component"].to_numpy(), Tree(points, own["n"].to_numpy())))
    (a, a_part, left), (b, b_part, right) = parts
    same = not side.any()
    x, y = left.pairs(right, lambda i, j: (a_part[i] != b_part[j]) & ((i < j) | (not same)))
    return pa.table({"a": pa.array(np.maximum(a[x], b[y])), "b": pa.array(np.minimum(a[x], b[y]))})


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    similar = F.arrow_udf(_similar, "boolean")
    left, right = (texts.select(F.col("id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    return pairs.join(left, "a").join(right, "b").where(similar("text_a", "text_b")).select("a", "b")


def _across(members: DataFrame, parts: DataFrame, texts: DataFrame) -> DataFrame:
    """Candidate pairs between different components, from a tree for each min-hash key.

    ``members`` has (key, id). A key with more than TREE_POINTS points is cut
    into blocks, and each pair of blocks is a search of its own.
    """
    placed = members.join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_keys = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("m"))
                 .where("low != high").select("key", F.ceil(F.col("m") / TREE_POINTS).cast("int").alias("blocks")))
    points = texts.select("id", "n", F.arrow_udf(_points, "binary")("text").alias("point"))
    rows = placed.join(open_keys, "key").withColumn("own", F.pmod(F.xxhash64("id", "key"), F.col("blocks")).cast("int"))
    rows = (rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("key", "id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                    (F.col("own") > F.col("other")).cast("int").alias("side")))
    return rows.join(points, "id").groupBy("key", "i", "j").applyInArrow(_search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """id, doc_id, n_shingles and component of every document; the component is the least linked id.

    ``id`` is doc_id, or a stand-in above all of them where doc_id is null.
    """
    space = Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.select(document_order().alias("id"), "text")
    sketches = space.write(texts.mapInArrow(_sketches, "id long, n long, whole long, keys array<long>"), "sketches")
    filled = sketches.where("n > 0")
    sets = filled.groupBy("whole").agg(F.min("id").alias("first"))
    copies = filled.select("id", "whole").join(sets, "whole").where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))

    keyed = filled.join(sets, (filled["whole"] == sets["whole"]) & (filled["id"] == sets["first"]), "left_semi")
    keyed = keyed.select("id", F.explode("keys").alias("key")).distinct()
    groups = keyed.groupBy("key").agg(F.count("*").alias("m"), F.min("id").alias("low"), F.max("id").alias("high")).where("m > 1")
    members = space.write(keyed.join(groups, "key").select("key", "id", "low", "high"), "members")
    involved = members.select("id").distinct()
    involved = space.write(texts.join(involved, "id").join(filled.select("id", "n"), "id").dropDuplicates(["id"]), "texts")

    # A few partners for each document connect most of every group.
    near = (members.groupBy("id").agg(F.min("low").alias("p0"), F.max("high").alias("p1"))
            .select("id", F.explode(F.array("p0", "p1")).alias("p")).where("id != p"))
    near = near.select(F.greatest("id", "p").alias("a"), F.least("id", "p").alias("b")).distinct()
    links = space.write(_verified(near, involved), "near-links")
    parts = connected(links)

    more = space.write(_verified(_across(members.select("key", "id"), parts, involved), involved), "far-links")
    parts = connected(links.unionByName(more).unionByName(copies))
    return (docs.select(document_order().alias("id"), "doc_id")
            .join(sketches.groupBy("id").agg(F.min("n").alias("n_shingles")), "id")
            .join(parts, "id", "left")
            .select("id", "doc_id", "n_shingles", F.coalesce("component", "id").alias("component")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each component, the one with the smallest doc_id."""
    extra = near_duplicates(docs).where("component != id").select("id").distinct()
    whole = docs.select(document_order().alias("id"), F.struct("*").alias("document"))
    return whole.join(extra, "id", "left_anti").select("document.*")
