"""Exact duplicates by progressive refinement: length, prefix hash, full hash.

Texts are equal when they are identical after each run of ASCII white space
becomes one space; a null text counts as empty. Each step looks only at rows
that the step before left in a group of several, so whole texts are hashed
only where length and prefix agree.

No text is shuffled to find its group. The lengths and prefixes that several
rows share are marked in a table of ``SLOTS`` bits, which has the same size for
any corpus, and each task looks its own rows up there. Two values may share a
bit; then a text is hashed without need and found to be alone.

The row with the smallest doc_id of a group stays (a null doc_id comes last;
of rows repeated whole, one stays). An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.session import Workspace

PREFIX_CHARS = 256
SLOTS = 1 << 24  # bits, in 262,144 rows of 64 at most


def normalised(text: str = "text") -> Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _where_shared(rows: DataFrame, sizes: DataFrame, *keys: str) -> DataFrame:
    """Rows with ``_shared``: whether ``sizes`` counts several rows (n) with the same keys."""
    slot = F.pmod(F.xxhash64(*keys), F.lit(SLOTS))
    marks = (sizes.groupBy(*keys).agg(F.sum("n").alias("n")).where("n > 1").select(slot.alias("_slot"))
             .groupBy(F.shiftright("_slot", 6).alias("_word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(_slot % 64 as int))")).alias("_bits")))
    found = rows.withColumn("_slot", slot).withColumn("_word", F.shiftright("_slot", 6)).join(F.broadcast(marks), "_word", "left")
    shared = F.coalesce(F.getbit("_bits", (F.col("_slot") % 64).cast("int")) == 1, F.lit(False))
    return found.withColumn("_shared", shared).drop("_slot", "_word", "_bits")


def _hashed(docs: DataFrame, carry: dict[str, Column]) -> DataFrame:
    """doc_id, the carried expressions, a row number, and the full hash where length and prefix are shared."""
    space = Workspace(docs.sparkSession, "exact-duplicates")
    shaped = (docs.select("doc_id", *[c.alias(n) for n, c in carry.items()], normalised().alias("_body"))
              .withColumn("_length", F.length("_body"))
              .withColumn("_prefix", F.xxhash64(F.substring("_body", 1, PREFIX_CHARS))))
    sizes = space.write(shaped.groupBy("_length", "_prefix").agg(F.count("*").alias("n")), "sizes")
    alike = _where_shared(sizes, sizes, "_length").where("_shared")
    full = F.when(F.col("_shared"), F.sha2("_body", 256)).alias("_full")
    # Written once: row numbers stay fixed and the texts are not read again.
    return space.write(_where_shared(shaped, alike, "_length", "_prefix")
                       .select("doc_id", *carry, full, F.monotonically_increasing_id().alias("_row")), "rows")


def _groups(hashed: DataFrame) -> DataFrame:
    """Size and first row of each full hash."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_first")
    return hashed.where("_full is not null").groupBy("_full").agg(first, F.count("*").alias("group_size"))


def duplicate_groups(docs: DataFrame, carry: dict[str, Column] | None = None) -> DataFrame:
    """doc_id, the carried expressions, keep_id, group_size and kept for every row."""
    carry = carry or {}
    hashed = _hashed(docs, carry)
    shared = (hashed.join(_groups(hashed), "_full")
              .select("doc_id", *carry, F.col("_first.doc_id").alias("keep_id"), "group_size",
                      (F.col("_row") == F.col("_first._row")).alias("kept")))
    alone = (hashed.where("_full is null")
             .select("doc_id", *carry, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                     F.lit(True).alias("kept")))
    return alone.unionByName(shared)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one row of each group of equal texts, all columns kept."""
    hashed = _hashed(docs, {"_document": F.struct("*")})
    # Row numbers are unique, so copies of one text do not meet in one task.
    first = _groups(hashed).select(F.col("_first._row").alias("_row"))
    kept = hashed.where("_full is not null").join(first, "_row", "left_semi")
    return hashed.where("_full is null").unionByName(kept.select(hashed.columns)).select("_document.*")
