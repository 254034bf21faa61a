"""The whole corpus pipeline on a small made-up corpus with odd rows."""

import collections
import random

import pytest

import corpus_pipeline
from cartwise.llm import jobs

SCHEMA = "doc_id long, text string, lang string, repeats int, _dropped string, id long"


def _corpus():
    """Made-up texts by kind; spam stands for poor quality."""
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randrange(2, 9))) for _ in range(600)]

    def prose(n):
        return " ".join(draw.choices(words, k=n))

    passage = prose(30)
    base = prose(200)
    return {
        "good": [prose(draw.randrange(40, 90)) for _ in range(120)] + [prose(20_000)],
        "spam": [" ".join(draw.choices(["$$$", "!!!", "CLICK", "WIN", "777", ">>>"], k=draw.randrange(40, 90))) for _ in range(120)],
        "copies": [base, base.replace(" ", "\n"), base],
        "near": [base + " and one more word"],
        "passages": [f"{prose(50)} {passage} {prose(50)}" for _ in range(3)],
        "odd": [None, "", " \n"],
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(kind, text) for kind, texts in _corpus().items() for text in texts]
    docs = [(k, text, None, 3, "x", 5) for k, (_, text) in enumerate(rows)]
    labels = [(k, int(kind != "spam")) for k, (kind, _) in enumerate(rows)]
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path, collections.Counter(kind for kind, _ in rows), dict(enumerate(kind for kind, _ in rows))


def test_each_stage_does_its_part(spark, folder):
    path, sizes, kinds = folder
    docs = jobs.read(spark, path, "documents")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path).checkpoint()
        assert docs.columns == columns, name
        left[name] = collections.Counter(kinds[r.doc_id] for r in docs.select("doc_id").collect())
    assert left["quality"]["spam"] == 0
    assert all(left["quality"][kind] == sizes[kind] for kind in ("good", "copies", "near", "passages"))
    assert left["exact duplicates"]["copies"] == 1 and left["exact duplicates"]["near"] == 1
    assert left["near duplicates"]["copies"] + left["near duplicates"]["near"] == 1
    assert left["repeated passages"]["good"] == sizes["good"]
    words = sorted(len(r.text.split()) for r in docs.collect() if kinds[r.doc_id] == "passages")
    assert words == [100, 100, 130]


def test_run_packs_what_is_left(spark, folder):
    path, sizes, kinds = folder
    sequences = collections.defaultdict(list)
    placed = corpus_pipeline.run(spark, path).collect()
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    packed = collections.Counter(kinds[k] for k in {r.doc_id for r in placed})
    assert packed["spam"] == 0 and packed["good"] == sizes["good"] and packed["passages"] == 3
    for inside in sequences.values():
        end = 0
        for offset, length in sorted(inside):
            assert offset == end
            end += length
        assert end <= 2048


def test_no_documents_give_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert jobs.document_quality(spark, str(tmp_path)).count() == 0
    assert jobs.document_languages(spark, str(tmp_path)).count() == 0
