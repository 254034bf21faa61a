"""Spelling variants: words one edit apart, found by asymmetric chunks.

Of two words, the shorter one is cut into two disjoint chunks. One inserted,
deleted or replaced letter leaves one of them whole, so the longer word holds it
at the same place or shifted by one. The longer word therefore offers the grams
that stand where such a chunk would, the two are joined on them, and the pairs
are verified.

Common beginnings and endings would bring many unrelated words together. Where
more than ``GROUP_ROWS`` words share a chunk, the part of the word that may hold
the edit is cut in two again, as often as needed. Each step doubles what a pair
must have in common, until only one letter is open; so no group grows with the
table, and every pair is found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.session import Workspace

LETTER_RUN = "[A-Za-zÀ-ÿ]+"
GROUP_ROWS = 500


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_counts(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n) of a column ``word``: how often each occurs; nulls, short and rare words are left out."""
    return (words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def _gap(word: str, start: str, stop: Column | str) -> Column:
    """Hash of a word without the part between two places, which count from 0."""
    stop = F.col(stop) if isinstance(stop, str) else stop
    w = F.col(word)
    return F.xxhash64(F.substring(w, F.lit(1), F.col(start)), F.substring(w, stop + 1, F.length(w)))


def _halves() -> Column:
    """The two halves of the open part; the chunk that stays whole for each is the other half."""
    middle = F.floor((F.col("start") + F.col("stop") + 1) / 2).cast("int")
    return F.inline(F.array(F.struct(F.col("start"), middle.alias("stop")),
                            F.struct(middle.alias("start"), F.col("stop"))))


def near_pairs(words: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Every pair (a, b) of distinct words that one edit turns into each other, once; a is not longer than b.

    ``words`` holds each word once, of two letters at least. A row stands for a word, the length its shorter
    partner has, and the part (start to stop, in the shorter word) that may hold the edit.
    """
    space = Workspace(words.sparkSession, "spelling")
    size = F.length("word")
    # As the shorter word (longer = 0), or as the longer one of a pair, by 0 or 1 letter.
    sides = words.select("word", F.inline(F.array(
        *[F.struct(F.lit(side).alias("side"), F.lit(longer).alias("longer"), (size - longer).alias("size"))
          for side, longer in (("a", 0), ("b", 0), ("b", 1))])))
    rows = sides.select("*", F.lit(0).alias("start"), F.col("size").alias("stop"))
    pairs, turn = None, 0
    while True:
        rows = (rows.select("word", "side", "longer", "size", _halves()).where("start < stop")
                .withColumn("rest", _gap("word", "start", F.col("stop") + F.col("longer"))))
        turn += 1
        rows = space.write(rows, f"chunks-{turn}")
        key = ["size", "start", "stop", "rest"]
        groups = (rows.groupBy(key).agg(F.count_if(F.col("side") == "a").alias("shorter"), F.count_if(F.col("side") == "b").alias("others"))
                  # A word alone meets itself once.
                  .where("shorter > 0 and others > 1")
                  .select(*key, ((F.col("shorter") + F.col("others") > group_rows) & (F.col("stop") - F.col("start") > 1)).alias("crowded")))
        groups = space.write(groups, f"groups-{turn}")
        found = rows.join(groups.where("not crowded").drop("crowded"), key)
        a = found.where("side = 'a'").select(*key, F.col("word").alias("a"))
        b = found.where("side = 'b'").select(*key, F.col("word").alias("b"), "longer")
        # Of the parts that could hold the edit, the one with the first difference speaks for the pair.
        first_difference = ((F.col("stop") == F.col("size"))
                            | (F.substring("a", F.lit(1), F.col("stop")) != F.substring("b", F.lit(1), F.col("stop"))))
        new = (a.join(b, key).where((F.col("longer") == 1) | (F.col("a") < F.col("b")))
               .where(first_difference & (F.levenshtein("a", "b", 1) == 1)).select("a", "b"))
        new = space.write(new, f"pairs-{turn}")
        pairs = new if pairs is None else pairs.unionByName(new)
        crowded = groups.where("crowded").drop("crowded")
        if crowded.isEmpty():
            return pairs
        rows = rows.join(crowded, key)


def _roots(forms: DataFrame, space: Workspace) -> DataFrame:
    """(word, root) of words with a form: the last one met by going from form to form.

    Each pass doubles the steps taken. A form occurs more often than its word, so there is no circle.
    """
    state, turn = space.write(forms.select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        further = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        turn += 1
        state = space.write(state.join(further, "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                            f"roots-{turn}")
        if state.where("moved").isEmpty():
            return state.drop("moved")
        state = state.drop("moved")


def variants(counts: DataFrame, times: int = 2) -> DataFrame:
    """Which word each word is a variant of: (word, form, root, n, n_near, form_n).

    ``counts`` holds each word once with the number n of its occurrences. The
    form is the most frequent word one edit away, the first in code-point order
    among equals, if it occurs at least ``times`` as often as the word (more
    than once as often); else it is null. The root is where the forms lead in
    the end, the word itself if it has no form. An empty table gives no rows.
    """
    space = Workspace(counts.sparkSession, "spelling-variants")
    counts = space.write(counts.select("word", "n"), "counts")
    pairs = near_pairs(counts.select("word"))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = (both.join(counts.withColumnRenamed("word", "b"), "b").groupBy(F.col("a").alias("word"))
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "b")).alias("top")))
    named = counts.join(near, "word", "left").withColumn("is_form", -F.col("top.less") >= times * F.col("n"))
    named = space.write(named.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                     F.when(F.col("is_form"), F.col("top.b")).alias("form"),
                                     F.when(F.col("is_form"), -F.col("top.less")).alias("form_n")), "forms")
    roots = _roots(named.where("form is not null"), space)
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
