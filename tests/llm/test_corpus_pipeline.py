"""The corpus pipeline from documents to token ids, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from barstats.llm import mixing


def test_stages_keep_one_of_each_text(spark, tmp_path):
    rng = random.Random(6)
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(300)]
             for lang, letters in (("xx", "abcdefgh"), ("yy", "mnopqrst"))}
    texts = [(" ".join(rng.choices(words[lang], k=60)), lang) for lang in ["xx"] * 30 + ["yy"] * 10]
    texts += [texts[0], texts[0], ("12 34", "xx"), (None, None)]
    rows = [(k, text, lang, "s", len(text or "")) for k, (text, lang) in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_tokens", "ids"]
    assert {r.doc_id for r in found.collect()} == set(range(40))
    assert found.filter("n_tokens = 0 or n_tokens * 4 <> octet_length(ids)").isEmpty()


def test_texts_that_share_an_id_or_have_none_stay(spark):
    rng = random.Random(5)
    a, b, c, d, e = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(5))
    docs = spark.createDataFrame([(None, a), (None, b), (1, c), (1, d), (2, d), (None, d), (3, e), (3, e), (None, None)],
                                 "doc_id long, text string")
    found = corpus_pipeline.distinct_documents(spark, docs, "").collect()
    assert Counter(map(tuple, found)) == Counter([(None, a), (None, b), (1, c), (1, d), (3, e), (None, None)])


def test_mixing_keeps_every_document(spark):
    rng = random.Random(7)
    words = {lang: ["".join(rng.choices("abcdefghijkl", k=rng.randint(2, 9))) for _ in range(300)] for lang in ("xx", "yy")}
    text = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    # texts in both languages: more of them for the small language also adds to the large one
    texts = [(text("xx", 40), "xx") for _ in range(1500)] + [(text("yy", 40), "yy") for _ in range(100)] + [
        (f"{text('xx', 5)} {text('yy', 5)}", None) for _ in range(1500)]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.even_languages(spark, docs, "").collect()} == set(range(len(texts)))
    mixed = mixing.mix(docs, docs.select("text", F.col("lang").alias("domain")), {"xx": 0.5, "yy": 0.5}, least_rate=1.0).toPandas()
    totals = (np.stack(mixed.memberships) * (mixed.n_tokens * mixed.rate).to_numpy()[:, None]).sum(axis=0)
    assert mixed.rate.min() >= 1 and np.allclose(totals / totals.sum(), 0.5, atol=0.01)


def test_python_tasks_get_a_few_megabytes_at_once(spark):
    docs = spark.range(0, 3000, 1, 1).selectExpr("id as doc_id", "repeat('ab ', 4000) as text")
    encoded = corpus_pipeline.token_ids(spark, docs, "")

    def batch_bytes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"held": [batch.nbytes]})

    assert max(r.held for r in docs.mapInArrow(batch_bytes, "held long").collect()) < 10_000_000
    assert encoded.count() == 3000
