"""Corpus operators over texts, each against a brute-force version or an exact round trip.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barstats.llm import bpe, languages, line_dedup, line_quality, mixing, queries, repeats, simhash, token_files
from barstats.llm.ngrams import ngram_counts
from barstats.llm.words import distinct_words
from barstats.sources.tables import new_work_dir

SCHEMA = "doc_id long, text string, lang string, rate string, first string, n_chars long"
WORDS = {"en": "the and thing that with over under house water", "fr": "le la eau été être maison où très déjà",
         "de": "der die und für über straße wasser schön groß"}


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choices(WORDS[lang].split(), k=n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts with nulls, blanks, copies, near copies, a very long one, and columns whose names operators add."""
    rng = random.Random(3)
    found = []
    for k in range(60):
        lang = rng.choice(list(WORDS))
        text = "\n".join(sentence(rng, lang, rng.randint(1, 40)) for _ in range(rng.randint(1, 4)))
        found.append([text, lang])
    found += [found[0], found[0], [found[1][0] + " extra", found[1][1]], [None, "en"], ["", None], [" \n\t", "fr"], ["...", "de"],
              ["<|endoftext|> it's 12 é日😀  \r\n x", None], [sentence(rng, "en", 30_000), "en"]]
    return [(k + 1, text, lang, "clash", "clash", len(text or "")) for k, (text, lang) in enumerate(found)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder(spark, docs) -> str:
    path = new_work_dir(spark, "test_documents")
    docs.write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_encode_like_whole_texts(tokenizer_path):
    tokenizer, rng = Tokenizer.from_file(tokenizer_path), random.Random(1)
    letters = [*"ab sS'trevmld\n\t 1٣é!?. \r日😀", "<|endoftext|>", "'re", "'ll"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 14))) for _ in range(3000)]
    words, numbers, counts = distinct_words(texts, ("<|endoftext|>",))
    ids = bpe.encode_words(words, tokenizer_path)
    ends = np.cumsum(counts)
    for text, end, n in zip(texts, ends, counts, strict=True):
        assert [i for w in numbers[end - n : end] for i in ids[w]] == tokenizer.encode(text, add_special_tokens=False).ids


def test_encode_and_decode(docs, rows, nothing, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    # few frequent words, so that the others are joined
    encoded = bpe.encode_documents(docs, tokenizer_path, block_bytes=500)
    ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()}
    assert ids == {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids for r in rows}
    assert {r.doc_id: r.text for r in bpe.decode_documents(encoded, tokenizer_path).collect()} == {r[0]: r[1] or "" for r in rows}
    assert bpe.encode_documents(nothing, tokenizer_path).isEmpty()


def test_token_files_find_every_document(spark, docs, rows, nothing, tokenizer_path):
    tokenizer, path = Tokenizer.from_file(tokenizer_path), new_work_dir(spark, "test_tokens")
    token_files.write_token_files(docs, path, tokenizer_path, shard_tokens=500)
    shards = [token_files.Shard(r.asDict()) for r in token_files.read_token_files(spark, path).orderBy("part", "shard").collect()]
    assert [i for s in shards for i in s.doc_ids.tolist()] == [r[0] for r in rows]
    for doc_id, text, *_ in rows:
        found = [ids.tolist() for s in shards if (ids := s.get(doc_id)) is not None]
        assert found == [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]]
    assert all(s.get(10**9) is None for s in shards)
    token_files.write_token_files(nothing, f"{path}_empty", tokenizer_path)
    assert token_files.read_token_files(spark, f"{path}_empty").isEmpty()


def test_one_document_is_found_in_its_own_shard(spark, docs, rows, tokenizer_path):
    tokenizer, path = Tokenizer.from_file(tokenizer_path), new_work_dir(spark, "test_tokens")
    merge_parts = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge_parts, "false")
    try:
        token_files.write_token_files(docs, path, tokenizer_path)
    finally:
        spark.conf.unset(merge_parts)
    shards = token_files.read_token_files(spark, path)
    assert shards.count() > 2
    for doc_id, text, *_ in (rows[0], rows[len(rows) // 2], rows[-1]):
        assert shards.filter((shards.first_id <= doc_id) & (shards.last_id >= doc_id)).count() == 1
        assert token_files.document_ids(shards, doc_id).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert token_files.document_ids(shards, 10**9) is None


def test_reported_places_and_checksums_of_token_files(spark, folder, rows, tokenizer_path):
    tokenizer, start, expected = Tokenizer.from_file(tokenizer_path), 0, []
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.token_file_documents(spark, folder).collect())) == expected


def test_fingerprints_by_their_definition(spark, folder, rows):
    def fingerprint(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
        return f"{sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes)):016x}"

    found = {r.doc_id: r.fingerprint for r in queries.simhash_groups(spark, folder).collect()}
    assert found == {r[0]: fingerprint(r[1]) for r in rows}


def test_repeated_ids_keep_their_own_entries():
    keys = token_files.shard_keys(np.array([5, 5, 5, 7]))
    assert sorted(token_files.PerfectHash.build(keys).slots(keys)) == [0, 1, 2, 3]


def groups_of(items: list, linked) -> list:
    """The first item of each item's group."""
    first = list(range(len(items)))
    for i in range(len(items)):
        for j in range(i):
            if first[i] != first[j] and linked(items[i], items[j]):
                old, new = max(first[i], first[j]), min(first[i], first[j])
                first = [new if f == old else f for f in first]
    return first


def test_simhash_groups(docs, rows, nothing):
    prints = [simhash.fingerprint(r[1] or "", 3) for r in rows]
    first = groups_of(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {row[0]: rows[f][0] for row, f in zip(rows, first, strict=True)}
    assert simhash.near_duplicates(nothing).isEmpty()


def test_crowded_simhash_shards_keep_all_connections(spark):
    rng = random.Random(4)
    values = sorted({rng.getrandbits(64) for _ in range(20)} | {5 ^ (1 << k) ^ (1 << j) for k in range(20) for j in range(9)})
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), tree_size=7).collect()
    pairs = {frozenset((values.index(r.a % 2**64), values.index(r.b % 2**64))) for r in links}
    near = lambda a, b: (a ^ b).bit_count() <= 3
    # a link may lead to any member of a group, so what counts are the groups
    assert groups_of(range(len(values)), lambda i, j: frozenset((i, j)) in pairs) == groups_of(values, near)


def test_near_equal_lines_stay_once(docs, rows, nothing):
    sets = lambda x: frozenset(x[k : k + 9] for k in range(max(len(x) - 9, 0) + 1))
    lines = [(r[0], k, sets(x.strip())) for r in rows for k, x in enumerate((r[1] or "").split("\n")) if x.strip()]
    first = groups_of(lines, lambda a, b: len(a[2] & b[2]) >= 0.8 * len(a[2] | b[2]))
    dropped = Counter(x[0] for k, x in enumerate(lines) if first[k] != k)
    found = line_dedup.remove_repeated_lines(docs)
    assert found.columns == [*docs.columns, "n_lines_removed"]
    assert {r.doc_id: r.n_lines_removed for r in found.collect()} == {r[0]: dropped[r[0]] for r in rows}
    assert found.filter("n_chars <> char_length(text)").isEmpty()
    assert line_dedup.remove_repeated_lines(nothing).isEmpty()


def test_lines_of_texts_without_an_id_stay_once(spark):
    rng = random.Random(11)
    shared, *own = ("".join(rng.choices("abcdefghijklmnop ", k=40)).strip() for _ in range(5))
    texts = [(None, f"{shared}\n{own[0]}"), (None, f"{own[1]}\n{own[2]}"), (1, f"{own[3]}\n{shared}"), (2, shared)]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"))
    assert Counter(map(tuple, found.collect())) == Counter(
        [(None, texts[0][1], 0), (None, texts[1][1], 0), (1, own[3], 1), (2, "", 1)])


@pytest.mark.parametrize("crowded", [1, 5000])
def test_repeated_bytes_go(docs, rows, nothing, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    data, length = {r[0]: (r[1] or "").encode() for r in rows}, 60
    starts = Counter(t[k : k + length] for t in data.values() for k in range(len(t) - length + 1))
    kept = {}
    for doc_id, text in data.items():
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if starts[text[k : k + length]] > 1:
                gone[k : k + length] = True
        kept[doc_id] = np.frombuffer(text, np.uint8)[~gone].tobytes()
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs, length).collect()} == kept
    assert repeats.remove_repeats(nothing, length).isEmpty()


def test_language_of_unseen_texts(spark, docs, nothing):
    rng = random.Random(8)
    unseen = [(k, sentence(rng, lang, 12), lang) for k, lang in enumerate([*WORDS] * 10)]
    model = languages.fit_languages(docs)
    found = languages.identify(spark.createDataFrame(unseen, "doc_id long, text string, lang string"), model)
    assert found.filter("lang_pred <> lang or rejected or score not between 0 and 1").isEmpty()
    odd = languages.identify(docs.filter("text is null or not text rlike '[a-z]'"), model)
    assert {(r.lang_pred, r.score, r.rejected) for r in odd.collect()} == {("und", 0.0, True)}
    assert {r.lang_pred for r in languages.identify(docs, languages.fit_languages(nothing)).collect()} == {"und"}


def test_texts_of_no_known_language_are_rejected(spark):
    rng = random.Random(12)
    # languages of the same letters, so that texts of one have n-grams of the others
    made = {lang: ["".join(rng.choices("abcdefghijkl", k=rng.randint(2, 8))) for _ in range(200)] for lang in ("xx", "yy", "zz")}
    text = lambda lang: " ".join(rng.choices(made[lang], k=rng.choice((1, 3, 10, 30, 100, 300))))
    table = lambda langs, n: spark.createDataFrame([(k, text(x), x) for k, x in enumerate(langs * n)], "doc_id long, text string, lang string")
    labelled = table(["xx", "yy"], 200).localCheckpoint()
    model = languages.fit_languages(labelled)
    # no labelled text is farther from its language than the limit
    assert languages.identify(labelled, model).filter("rejected").isEmpty()
    found = languages.identify(table(["xx", "yy", "zz"], 100), model).filter("length(text) > 100")
    assert found.filter("rejected <> (lang = 'zz')").isEmpty()


def test_letters_that_stand_alone_count(docs):
    texts = ["A", "x = 5", "a b c", "水", "1 2", "", None, "é"]
    counts, _ = next(ngram_counts(texts))
    assert counts.sum(axis=1).tolist() == [1, 1, 3, 1, 0, 0, 0, 1]
    names, _, _ = languages.fit_languages(docs).predict(texts)
    assert [name == "und" for name in names] == [False, False, False, False, True, True, True, False]


def test_quality_of_unseen_texts(spark, nothing):
    rng = random.Random(9)
    good = lambda: "\n".join(sentence(rng, "en", 15) for _ in range(4))
    text = lambda k: good() if k % 2 else good().upper().replace(" ", "!! ")
    table = lambda ids: spark.createDataFrame([(k, text(k), k % 2) for k in ids], "doc_id long, text string, quality int")
    model = line_quality.fit_lines(table(range(80)))
    found = line_quality.score_quality(table(range(100, 140)), model)
    assert found.filter("(score >= 0.7) <> (quality = 1)").isEmpty()
    blank = spark.createDataFrame([(1, None), (2, ""), (3, " \n")], "doc_id long, text string")
    assert [r.score for r in line_quality.score_quality(blank, model).collect()] == [0.5] * 3
    untaught = line_quality.fit_lines(nothing.withColumn("quality", F.lit(1)))
    assert line_quality.score_quality(blank, untaught).filter("score <> 0.5").isEmpty()


def test_quality_learns_from_all_lines_of_long_texts(spark):
    rng = random.Random(10)
    clean = lambda n: [sentence(rng, "en", 12) for _ in range(n)]
    # made up for the test: only the first lines of the bad texts are noise
    noise = lambda n: [x.upper().replace(" ", "!! ") for x in clean(n)]
    texts = [(clean(1_200), 1) if k % 2 else (noise(700) + clean(500), 0) for k in range(8)]
    model = line_quality.fit_lines(spark.createDataFrame(
        [(k, "\n".join(lines), label) for k, (lines, label) in enumerate(texts)], "doc_id long, text string, quality int"))
    bad, good = model.score(["\n".join(noise(5)), "\n".join(clean(5))])
    assert bad < 0.1 and good > 0.6


def test_chain_marginals_match_all_labellings():
    evidence, steps = np.array([0.3, -1.0, 2.0, 0.5]), np.array([[0.2, -0.4], [0.1, 0.9]])
    weights = np.zeros((2, 2, 2))
    for labels in np.ndindex(2, 2, 2):
        weights[labels] = np.exp(sum(evidence[k] * x for k, x in enumerate(labels)) + sum(steps[a, b] for a, b in zip(labels, labels[1:])))
    expected = [weights[1].sum(), weights[:, 1].sum(), weights[:, :, 1].sum()] / weights.sum()
    good, _, _ = line_quality.chain_marginals(evidence, np.array([3, 1]), steps)
    assert np.allclose(good, [*expected, 1 / (1 + np.exp(-0.5))])


def test_mixing_meets_the_weights(docs, nothing):
    weights = {"de": 0.4, "en": 0.4, "fr": 0.2}
    mixed = mixing.mix(docs, docs.select("text", F.col("lang").alias("domain")), weights)
    table = mixed.toPandas()
    totals = (np.stack(table.memberships) * (table.n_tokens * table.rate).to_numpy()[:, None]).sum(axis=0)
    assert np.allclose(totals / totals.sum(), [0.4, 0.4, 0.2], atol=0.01)
    assert (table.rate >= 0).all() and (abs(table.copies - table.rate) < 1).all()
    assert mixing.repeat_rows(mixed, docs.columns).count() == table.copies.sum()
    untaught = mixing.mix(docs, nothing.select("text", F.col("lang").alias("domain")))
    assert untaught.filter("copies <> 1").isEmpty()
