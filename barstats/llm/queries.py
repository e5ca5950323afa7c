"""One query per corpus operator over the tables of a folder; each returns a digest row per document or vector."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barstats.llm import (alignment, bpe, languages, line_dedup, line_quality, mixing, nearest, ranked_search, repeats, simhash,
                          token_files, url_rules, vector_links)
from barstats.llm.tables import map_batches, read_table
from barstats.sources.tables import new_work_dir


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    path = tokenizer_file()

    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column("ids").to_pylist()
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
            "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
            "decoded_sha256": [hashlib.sha256(t).hexdigest() for t in bpe.decoded_texts(ids, path)]})

    encoded = bpe.encode_documents(read_table(spark, folder, "documents"), path)
    return map_batches(encoded, digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
                       "ids", 1_000_000)


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, then read each one back through the index.

    Returns per document the position of its first id among all ids, its count of ids with the end id,
    and the checksum of those ids.
    """
    path = new_work_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file())
    shards = token_files.read_token_files(spark, path)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = token_files.Shard(row)
                slots = shard.find(token_files.shard_keys(shard.doc_ids))
                yield pa.RecordBatch.from_pydict({
                    "part": np.full(len(slots), row["part"], np.int32), "shard": np.full(len(slots), row["shard"], np.int32),
                    "doc_id": pa.array(shard.doc_ids, mask=shard.doc_ids == token_files.NO_ID),
                    "offset": shard.offsets[slots], "n_tokens": shard.lengths[slots],
                    "ids_crc32": np.array([zlib.crc32(shard.ids(s).tobytes()) for s in slots], np.int64)})

    found = shards.mapInArrow(look_up, "part int, shard int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return found.join(token_files.shard_starts(shards), ["part", "shard"]).select(
        "doc_id", (F.col("shard_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, at most three bits apart."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five other vectors with the highest integer inner product, for every fiftieth vector id."""
    rows = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), nearest.scaled(F.col("embedding"), 256).alias("vector"))
    return nearest.top_k(rows, F.col("id") % 50 == 0, k=5)


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with the same label and a cosine of at least 0.98."""
    return vector_links.linked_vectors(read_table(spark, folder, "embeddings"), cosine=0.98)


def held_out(parts: int, part: int) -> Column:
    """True for the documents whose checksum leaves them out of learning."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of those with a known one."""
    docs = read_table(spark, folder, "documents")
    model = languages.fit_languages(docs.filter(~held_out(5, 0)))
    return languages.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality").filter(~held_out(4, 2))
    model = line_quality.fit_lines(docs.join(labels, "doc_id"))
    return line_quality.score_quality(docs, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rate and copies of every document that even out the languages' shares of all words."""
    docs = read_table(spark, folder, "documents")
    return mixing.mix(docs.select("doc_id", "text", "source"), docs.select("text", F.col("lang").alias("domain"))).drop("text")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that nearly equal an earlier line of the corpus."""
    return line_dedup.remove_repeated_lines(read_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings of 200 that occur more than once."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that score highest for each benchmark item."""
    index = ranked_search.index_documents(read_table(spark, folder, "documents"))
    return ranked_search.rank_documents(index, read_table(spark, folder, "benchmark"), k=20)


#: What is kept and what is left out of the web pages.
PAGE_RULES = (
    url_rules.Rule("allow", "org", "/"),
    url_rules.Rule("block", "example.org", "/es/"),
    url_rules.Rule("block", "example.org", "/en/1"),
    url_rules.Rule("allow", "com", "/fr/"),
    url_rules.Rule("block", "com", "/de/"),
)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or through the other URLs of the same page."""
    pages = read_table(spark, folder, "pages")
    return url_rules.judge_urls(pages, url_rules.page_links(pages), PAGE_RULES)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual the links between them are."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return alignment.align_documents(read_table(spark, folder, "documents"), tokenizer_file(), pieces)[0]
