"""Spelling variants against brute force over all pairs of made-up words."""

import itertools
import random

import pytest

from cartwise.llm import spelling


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.fixture(scope="module")
def counts():
    """Words over two letters crowd together; the others share long beginnings or endings."""
    draw = random.Random(4)
    made = {"".join(draw.choices("ab", k=draw.randrange(2, 9))) for _ in range(150)}
    made |= {"counter" + "".join(draw.choices("éèn", k=3)) for _ in range(20)} | {x + "ization" for x in "abcdéÿ"}
    made |= {"alone", "x" * 300, "x" * 301, "y" + "x" * 300}
    return {word: draw.choice([1, 3, 4, 8, 20, 20, 70]) for word in sorted(made)}


def test_every_pair_is_found_once(spark, counts):
    words = spark.createDataFrame([(w,) for w in counts], "word string")
    expected = {frozenset(p) for p in itertools.combinations(counts, 2) if one_edit(*p)}
    for group_rows in (2, 30, 500):
        found = spelling.near_pairs(words, group_rows).collect()
        assert len(found) == len(expected) and {frozenset(r) for r in found} == expected
        assert all(len(r.a) <= len(r.b) for r in found)


def test_forms_lead_to_roots(spark, counts):
    form, near = {}, {w: [v for v in counts if one_edit(v, w)] for w in counts}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(w, f, root(w), counts[w], len(near[w]), counts.get(f)) for w, f in form.items()}
    rows = spark.createDataFrame([(w, n, "?") for w, n in counts.items()], "word string, n long, root string")
    assert set(map(tuple, spelling.variants(rows).collect())) == expected
    assert spelling.variants(rows.limit(0)).count() == 0


def test_word_counts(spark):
    words = spark.createDataFrame([("house",)] * 3 + [("rare!",)] * 2 + [("the",)] * 9 + [(None,)] * 5, "word string")
    assert list(map(tuple, spelling.word_counts(words).collect())) == [("house", 3)]
    assert words.select(spelling.ascii_lower(words.word)).distinct().count() == 4
    accented = spark.createDataFrame([("ÀZ",)], "word string")
    assert accented.select(spelling.ascii_lower(accented.word)).first()[0] == "Àz"
