"""Whole jobs over a data folder; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import (exact_dedup, jaccard_join, language, packing, pieces, quality, shards, spelling, substring_dedup,
                          vector_codes, vector_search, warc, word_pieces)
from cartwise.session import Workspace


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and which row of each group stays."""
    digest = {"text_sha256": F.sha2(exact_dedup.normalised(), 256)}
    found = exact_dedup.duplicate_groups(read(spark, data_dir, "documents"), digest)
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_shards(spark: SparkSession, data_dir: str, shard_count: int = 24) -> DataFrame:
    """Every document's shard and place, with shard sizes nearly equal in bytes."""
    space = Workspace(spark, "shards")
    rows = space.write(shards.slot_rows(read(spark, data_dir, "documents")), "rows")
    placed = shards.balance(shards.slot_bytes(rows), shard_count)
    slot_map = shards.save_map(spark, space.table_path("slot_map"), 1, placed)
    return shards.place(rows, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def _fold(parts: int, key: str = "doc_id"):
    """crc32 of the id as text, modulo ``parts``: a split that any tool can repeat."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts


QUALITY_THRESHOLD = 0.3


def quality_scorer(docs: DataFrame, labels: DataFrame):
    """A scorer that has learnt from all texts but no label of the fifth held out."""
    return quality.fit(docs, labels.where(_fold(5) != 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs = read(spark, data_dir, "documents")
    score = quality_scorer(docs, read(spark, data_dir, "labels"))
    return (docs.select("doc_id", (_fold(5) == 0).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of each document, learnt without the quarter held out."""
    docs = read(spark, data_dir, "documents")
    label = language.labels(language.fit(docs.where(_fold(4) != 2)))
    return (docs.select("doc_id", (_fold(4) == 2).alias("held_out"), label("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def _tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document and the text they decode to, as digests."""
    both = pieces.round_trip(_tokenizer_file("piece_bpe_32k.model"))
    found = read(spark, data_dir, "documents").select("doc_id", both("text").alias("found"))
    return found.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("found.ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("found.decoded", 256).alias("decoded_sha256"))


def document_word_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased byte-pair ids of each document and the text they decode to, as digests."""
    both = word_pieces.round_trip(_tokenizer_file("word_bpe_49k.json"))
    found = read(spark, data_dir, "documents").select("doc_id", both("text").alias("found"))
    return found.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("found.ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("found.decoded", 256).alias("decoded_sha256"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Place every document's tokens in sequences of at most 2048."""
    cut = packing.pieces(_tokenizer_file("byte_bpe_50k.json"))
    rows = (docs.select("doc_id", F.inline(cut("text")))
            .select("doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                    F.crc32("ids").alias("ids_crc32")))
    return packing.pack(Workspace(docs.sparkSession, "packing").write(rows, "pieces"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences packed from all documents."""
    return pack_documents(read(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all pages in web archives and list the records read back."""
    archives, folder = warc.archive_pages(read(spark, data_dir, "pages"))
    return warc.read(archives.repartition(max(1, archives.count())), folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k vectors of highest inner product for every fiftieth embedding."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", vector_search.quantised("embedding").alias("vector"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier."""
    found = substring_dedup.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2("repeats.kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, named by its smallest doc_id."""
    found = jaccard_join.near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"))


SLIP_RATE = 97


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequent words of all documents, each with the commoner spelling it is a variant of.

    One occurrence in ``SLIP_RATE``, chosen by a checksum of document and word, loses a letter
    first, so that slips of known origin are among the variants.
    """
    runs = F.regexp_extract_all("text", F.lit(spelling.LETTER_RUN), F.lit(0))
    words = (read(spark, data_dir, "documents").select("doc_id", F.explode(runs).alias("word"))
             .withColumn("word", spelling.ascii_lower(F.col("word")))
             .withColumn("checksum", F.crc32(F.concat_ws(":", F.col("doc_id").cast("string"), "word").cast("binary"))))
    lost = (F.col("checksum") % F.length("word")).cast("int")
    shortened = F.concat(F.substring("word", F.lit(1), lost), F.substring("word", lost + 2, F.length("word")))
    return spelling.variants(spelling.word_counts(
        words.select(F.when(F.col("checksum") % SLIP_RATE == 0, shortened).otherwise(F.col("word")).alias("word"))))


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four bytes for each embedding, with the error that they leave, alone and by label."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "label", vector_codes.scaled("embedding", 1024).alias("vector"))
    coded, books = vector_codes.compress(vectors)
    by_label = coded.groupBy("row.label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(by_label, F.col("row.label").eqNullSafe(F.col("_label")))
            .select("row.vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
