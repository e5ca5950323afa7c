"""Prepare a text corpus for training: from raw documents to token ids.

Every stage takes the documents that its predecessor kept and returns them changed or thinned out;
the last returns token ids.  Between stages the documents are written to shared storage and read
again, so a lost executor costs at most the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barstats.llm import bpe, languages, line_dedup, mixing, simhash
from barstats.llm.queries import tokenizer_file
from barstats.llm.tables import read_table, stored


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; texts without a letter and texts unlike all of them go."""
    model = languages.fit_languages(docs)
    return languages.identify(docs, model).filter("not rejected").select(*docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that nearly equal an earlier one; those with nothing else go."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    return cleaned.filter("n_lines_removed = 0 or text rlike '\\\\S'").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return simhash.first_of_each_group(docs, shingle_words=3, max_distance=3)


def even_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that the smaller languages weigh more; each stays at least once."""
    mixed = mixing.mix(docs, docs.select("text", F.col("lang").alias("domain")), least_rate=1.0)
    return mixing.repeat_rows(mixed, docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """`doc_id`, `n_tokens` and the token `ids` (little-endian unsigned 32-bit integers) of each document."""
    encoded = bpe.encode_documents(docs, tokenizer_file())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("languages", known_languages),
    ("line dedup", distinct_lines),
    ("near-duplicates", distinct_documents),
    ("mixing", even_languages),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents` of the folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
