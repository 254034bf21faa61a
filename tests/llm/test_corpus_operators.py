"""Corpus operators against brute force on small made-up texts with odd rows."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwise.llm import exact_dedup, jaccard_join, jobs, language, packing, quality, shards, substring_dedup, vector_search, warc
from cartwise.llm.components import connected

SCHEMA = "doc_id long, text string, id long, n string, component double, _full string, score int"


def _texts():
    """Made-up texts: copies, near copies, shared passages, and null, empty, blank and long ones."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=draw.randrange(1, 7))) for _ in range(400)]
    new = lambda n: draw.choices(words, k=n)
    base, passage = new(120), new(45)
    texts = [None, "", " \n\t", "one", "One", "a b c d e", "A b\nc  d e", "x " * 90, "x " * 90, " ".join(new(30_000))]
    for k in range(12):
        edited = list(base)
        for _ in range(k % 5):
            edited[draw.randrange(len(edited))] = f"new{draw.random()}"
        texts += [" ".join(edited), " ".join(edited).upper(), "\n".join(new(30) + passage + new(k * 9))]
    return texts + [" ".join(new(60)) for _ in range(15)]


@pytest.fixture(scope="module")
def rows():
    ids = random.Random(8).sample(range(-50, 900), len(_texts()))
    return [(i, t, 7, "a", 0.5, "b", 1) for i, t in zip(ids, _texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(spark, docs, rows, none):
    groups = collections.defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0d]+", " ", text or "")].append(i)
    expected = {(i, min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    assert set(map(tuple, exact_dedup.duplicate_groups(docs).collect())) == expected
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {min(g) for g in groups.values()}
    twice = spark.createDataFrame([(None, "a"), (None, "a"), (2, "a"), (3, "b"), (3, "b")], "doc_id long, text string")
    assert sorted(exact_dedup.drop_exact_duplicates(twice).collect()) == [(2, "a"), (3, "b")]
    assert exact_dedup.drop_exact_duplicates(none).count() == 0


def test_repeated_passages(spark, docs, rows, none):
    seen, expected = set(), set()
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        expected.add((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    found = substring_dedup.remove_repeats(docs)
    assert set(map(tuple, found.select("doc_id", "repeats.*").collect())) == expected
    assert substring_dedup.drop_repeats(docs).columns == docs.columns
    assert substring_dedup.drop_repeats(none).count() == 0
    text = " ".join(map(str, range(25)))
    unknown = spark.createDataFrame([(None, text), (5, text), (5, text)], "doc_id long, text string")
    assert {(r.doc_id, r.repeats.n_removed) for r in substring_dedup.remove_repeats(unknown).collect()} == {(None, 25), (5, 0)}


def test_near_duplicates(docs, rows, none):
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    part = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                old, new = max(part[a], part[b]), min(part[a], part[b])
                part = {i: new if p == old else p for i, p in part.items()}
    found = jaccard_join.near_duplicates(docs).select("doc_id", "n_shingles", "component")
    assert set(map(tuple, found.collect())) == {(i, len(sets[i]), part[i]) for i in sets}
    assert {r.doc_id for r in jaccard_join.drop_near_duplicates(docs).collect()} == set(part.values())
    assert jaccard_join.drop_near_duplicates(none).count() == 0


def test_tree_finds_every_pair_within_the_bound():
    rng = np.random.default_rng(1)
    points = rng.poisson(1, (300, jaccard_join.GROUPS))
    points[150:] = np.maximum(points[:150] + rng.integers(-1, 2, (150, jaccard_join.GROUPS)) * (rng.random((150, 1)) < 0.5), 0)
    sizes = points.sum(axis=1)
    tree = jaccard_join.Tree(points, sizes)
    found = set(zip(*tree.pairs(tree, lambda i, j: i < j)))
    assert found == {(a, b) for a in range(300) for b in range(a + 1, 300)
                     if jaccard_join.may_link(points[a], sizes[a], points[b], sizes[b])}
    assert len(found) >= 50


def test_components_of_long_and_wide_graphs(spark):
    edges = [(k, k + 1) for k in range(60)] + [(100, 101 + k) for k in range(40)] + [(7, 7), (200, 199), (200, 199)]
    found = {r.id: r.component for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 141), 100), 199: 199, 200: 199}


def test_only_letters_speak_for_a_language():
    """Emoji and full-width punctuation are no letters; Tifinagh and Coptic have some."""
    model = language.Model(["en"], np.ones((1, language.GRAMS + language.SCRIPT_COUNT)))
    texts = pa.array(["\U0001f600 \U0001f680", "\uff01\uff1f", "\u2d30\u2d31", "\u2c81\u2c83", "h\u00e9"])
    assert [x["lang"] for x in model.label(texts).to_pylist()] == ["und", "und", "en", "en", "en"]


def test_packing_places_every_token(docs, rows, none):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t, *_ in rows}
    sequences, covered = collections.defaultdict(list), collections.Counter()
    for r in jobs.pack_documents(docs).collect():
        assert zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
        covered[r.doc_id] += r.length
    assert covered == {i: len(x) for i, x in ids.items()}
    for placed in sequences.values():
        ends = np.cumsum([n for _, n in sorted(placed)])
        assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= packing.CAPACITY
    assert len(sequences) == -(-sum(covered.values()) // packing.CAPACITY)
    assert jobs.pack_documents(none).count() == 0


def test_tokens_of_words_join_to_those_of_the_text():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(2)
    own = packing.byte_tokenizer(jobs._tokenizer_file("byte_bpe_50k.json"))
    for _ in range(3000):
        text = "".join(draw.choices(["a", "it's", " ", " ", "\n", "\t", "9", "é", "!", " ", "漢", "<|endoftext|>"], k=draw.randrange(12)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_long_runs_and_special_tokens():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own = packing.byte_tokenizer(jobs._tokenizer_file("byte_bpe_50k.json"))
    assert np.frombuffer(own.encode("<|endoftext|>"), "<u4").tolist() == [50256]
    for text in ("\n" * 2_000_000, "a " + "\n" * 9000 + " b", "xy" * 50_000 + " z", "a\n <|endoftext|> b"):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_groups_share_what_they_leave_over(spark):
    """Seven groups alone would each leave a sequence partly filled; together they need one more than the least at most."""
    draw = random.Random(1)
    lengths = [draw.randrange(1, 700) for _ in range(2000)]
    rows = spark.createDataFrame([(k, n) for k, n in enumerate(lengths)], "doc_id long, length long")
    placed = packing.pack(rows, group_pieces=300).collect()
    sequences = collections.defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted(r.doc_id for r in placed) == list(range(2000))
    assert len(sequences) <= -(-sum(lengths) // packing.CAPACITY) + 1
    for inside in sequences.values():
        ends = np.cumsum([n for _, n in sorted(inside)])
        assert [o for o, _ in sorted(inside)] == [0, *ends[:-1]] and ends[-1] <= packing.CAPACITY


def test_exchanges_empty_a_bin():
    """Best fit leaves four bins here; exchanging documents saves one."""
    lengths = np.array([6, 5, 4, 4, 3, 3, 3, 2])
    bins, offsets = packing.pack_lengths(lengths, 10)
    assert len(set(bins)) == 3 and max(offsets + lengths) <= 10


def test_exchanges_reach_beyond_many_bins_alike():
    """The 300 emptiest bins of best fit hold the same lengths; what they need lies in fuller ones."""
    lengths = np.repeat([1034, 532, 522, 492], [300, 300, 300, 600])
    bins, offsets = packing.pack_lengths(lengths, 2048)
    assert len(set(bins)) == 450 and max(offsets + lengths) <= 2048


def test_shards_are_even_and_stable(docs, rows, none):
    placed = shards.slot_rows(docs)
    sizes = shards.slot_bytes(placed)
    assert sum(sizes.values()) == sum(len((t or "").encode()) + 8 for _, t, *_ in rows)
    made_up = {slot: 50 + slot % 17 for slot in range(shards.SLOTS)}
    first = shards.balance(made_up, 24)
    grown = shards.balance(made_up, 25, first)
    loads = collections.Counter()
    for slot, shard in grown.items():
        loads[shard] += made_up[slot]
    assert max(loads.values()) - min(loads.values()) < 100
    assert sum(first[s] != grown[s] for s in first) < 1.1 * shards.SLOTS / 25
    assert shards.slot_rows(none).count() == 0


def test_archives_round_trip(spark):
    big = "é" * 700
    pages = spark.createDataFrame([(1, "http://a/ü b", big), (9, None, big), (4, "u", big), (2, "u", "small"), (3, "u", "small"),
                                   (5, "u", None), (6, "u\r\nX: y", "\r\n\r\nWARC/1.1\r\n")], "page_id long, url string, html string")
    archives, folder = warc.archive_pages(pages)
    found = {r.page_id: r for r in warc.read(archives, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items() if r.record_type == "revisit"} == {
        1: ("revisit", 9), 4: ("revisit", 9)}
    for r in pages.collect():
        payload = (r.html or "").encode()
        got = found[r.page_id]
        assert (got.url, got.payload_bytes, got.payload_digest) == (r.url, len(payload), hashlib.sha1(payload).hexdigest())
        assert got.record_type == "revisit" or bytes(got.payload) == payload
    archives, folder = warc.archive_pages(pages.limit(0))
    assert warc.read(archives, folder).count() == 0


def test_vector_search_is_exact(spark):
    rng = np.random.default_rng(4)
    vectors = [(k, [float(x) for x in rng.normal(0, 1, 8)]) for k in range(300)]
    vectors += [(k, vectors[0][1]) for k in range(300, 340)]  # ties
    odd = [(400, None), (401, [1.0, None]), (402, [float("nan")] * 8), (403, [float("inf")] * 8), (404, [0.0] * 8), (405, [3.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    whole = table.select("vec_id", vector_search.quantised("embedding").alias("vector"))
    known = {k: np.pad(np.floor(256 * np.array(v)), (0, 8 - len(v))) for k, v in vectors + odd[4:]}
    expected = set()
    for q in range(0, 410, 9):
        if q in known:
            best = sorted((-int(known[q] @ v), k) for k, v in known.items() if k != q)[:5]
            expected |= {(q, rank + 1, k, -score) for rank, (score, k) in enumerate(best)}
    assert set(map(tuple, vector_search.top_k(whole, whole.where("vec_id % 9 = 0"), 5).collect())) == expected
    assert vector_search.top_k(whole.limit(0), whole.limit(0), 5).count() == 0


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = jobs.document_quality(spark, folder).where("held_out").join(jobs.read(spark, folder, "labels"), "doc_id")
    rows = found.select("quality", "score").toPandas()
    good, bad = (rows.score[rows.quality == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.9
    with pytest.raises(ValueError):
        quality.fit(jobs.read(spark, folder, "documents"), spark.createDataFrame([(1, 1)], "doc_id long, quality int"))


def test_languages_and_their_spans(spark, data_root):
    known = jobs.read(spark, os.path.join(data_root, "sf0.01"), "documents")
    found = jobs.document_languages(spark, os.path.join(data_root, "sf0.01")).where("held_out").join(known, "doc_id")
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()
    label = language.labels(language.fit(known))
    parts = [known.where(F.col("lang") == x).orderBy("doc_id").first().text.split()[:60] for x in ("en", "fr")]
    odd = spark.createDataFrame([(0, " ".join(parts[0] + parts[1])), (1, None), (2, ""), (3, "12 !? …"), (4, "w" * 100_000)], "k int, text string")
    out = {r.k: r.found for r in odd.select("k", label("text").alias("found")).collect()}
    assert [s.lang for s in out[0].spans] == ["en", "fr"] and abs(out[0].spans[0].end_word - 60) <= 2
    assert [(out[k].lang, out[k].score, out[k].spans) for k in (1, 2, 3)] == [("und", 0.0, [])] * 3
    assert out[4].lang != "und"


def test_a_language_with_few_texts_is_found(spark):
    """Made-up texts; the second language has under 0.1 % of the words in their common script."""
    common, rare = "the house and the garden ", "la casa y el jardín "
    learnt = spark.createDataFrame([(common * 1000, "en")] * 4 + [(rare * 2, "es")], "text string, lang string")
    label = language.labels(language.fit(learnt))
    assert [r[0] for r in spark.createDataFrame([(common,), (rare,)], "text string").select(label("text").lang).collect()] == ["en", "es"]
