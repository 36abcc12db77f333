"""Corpus jobs over a folder of tables: ``(spark, data_dir) -> DataFrame``.

Each runs one operator over the whole of its table and returns its result by key,
with texts and files reduced to counts and digests.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import (
    bpe,
    byte_cnn,
    decontaminate,
    labelled,
    language,
    ngram_join,
    packing,
    quality_rules,
    secrets,
    shards,
    toxicity,
    vector_codes,
    warc,
    whitening,
)
from loanlens.session import ensure_checkpoint_dir

SHARDS = 40
#: About as many labelled documents at most are used to fit a model.
LABELLED = 20_000
#: The same for the network, which is trained on the driver.
TRAINED = 4_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names, the byte-level one by default."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document, certify cutoffs by language on the labelled ones, and say which are kept."""
    ensure_checkpoint_dir(spark)
    measured = quality_rules.measure(table(spark, data_dir, "documents"), ["doc_id", "lang"]).checkpoint()
    cutoffs = quality_rules.certify_cutoffs(measured, table(spark, data_dir, "labels"), "lang")
    return quality_rules.apply_cutoffs(measured, cutoffs, "lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "badness")


def tokenize_and_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests prove both."""
    return bpe.round_trip(table(spark, data_dir, "documents"), tokenizer_file(), keep=["doc_id"])


def link_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return ngram_join.link_near_copies(table(spark, data_dir, "documents"))


def fold(of: int) -> Column:
    """A document's fold among ``of``, by the checksum of its key."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a grammar fitted on four of five folds of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    examples = labelled.sample(docs, table(spark, data_dir, "labels").where(fold(5) != 0), "toxic", LABELLED)
    return toxicity.score(docs, toxicity.fit(examples), keep=["doc_id"]).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return decontaminate.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a network trained on three of four folds of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    examples = labelled.sample(docs, table(spark, data_dir, "labels").where(fold(4) != 2), "quality", TRAINED)
    return byte_cnn.score(docs, byte_cnn.fit(examples), keep=["doc_id"]).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and every web page; a document's source takes the place of a host."""
    docs, pages = table(spark, data_dir, "documents"), table(spark, data_dir, "pages")
    none = F.lit(None)
    rows = docs.select("doc_id", none.cast("long").alias("page_id"), "text", F.col("source").alias("host"), none.cast("string").alias("declared")).union(
        pages.select(none.cast("long"), "page_id", language.visible(F.col("html")), F.lower(F.regexp_extract("url", "^[a-zA-Z]+://([^/:?#]+)", 1)),
                     language.declared(F.col("html"))))
    return language.identify(rows, *language.learn(docs)).select("doc_id", "page_id", "language", "probability", "declared", "host")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list what comes back from them."""
    archives = warc.write(table(spark, data_dir, "pages"), warc.new_folder(spark))
    return warc.read(archives, payloads=False).where("not gap").select(
        F.col("record").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def shuffle_into_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into shards in random order, with row counts one apart at most."""
    return shards.assign(table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the secrets of every document by kind, and list their places."""
    found = secrets.scan(table(spark, data_dir, "documents"), keep=["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda x: x["kind"] != "entropy")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"), count("entropy"))


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding vector, its error and that of its label, and a digest of the codebooks."""
    ensure_checkpoint_dir(spark)
    coded = vector_codes.compress(table(spark, data_dir, "embeddings"), keep=["vec_id", "label"])
    digest = hashlib.sha256(",".join(map(str, coded.codebooks.ravel().tolist())).encode()).hexdigest()
    hexadecimal = F.array_join(F.transform("code", lambda k: F.lower(F.lpad(F.hex(k), 2, "0"))), "")
    rows = coded.rows.select("vec_id", "label", hexadecimal.alias("code"), "error")
    return vector_codes.with_group_total(rows, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in sequences of 2,048 tokens."""
    ensure_checkpoint_dir(spark)
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), keep=["doc_id"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def whiten_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding vector along the four strongest principal components, whitened."""
    return whitening.whiten(table(spark, data_dir, "embeddings"), keep=["vec_id"])
