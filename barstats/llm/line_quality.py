"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad.  Its evidence are simple shares (capitals, symbols, digits,
repeated words, length) of the line itself and of the lines beside it; the chain weighs how often
good and bad lines follow each other.  Forward-backward gives each line's chance of being good, and a
document's score is the mean of those chances, weighted by line length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barstats.llm.tables import map_batches
from barstats.llm.words import LETTER, NUMBER, SPACE, character_classes, distinct_words

#: Documents of each label that are learned from.
FITTED_DOCUMENTS = 1_000
#: Longer documents are learned from as several chains of this many lines, since a chain is walked line by line.
#: All lines of such a document together weigh as much as one chain, so that it does not outweigh the others.
CHAIN_LINES = 500
STEPS, STEP_SIZE, SHRINKAGE = 150, 0.1, 1e-3
SHARES = 7
#: Texts scored at once.
TEXTS = 512


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Evidence of every line that is not blank, its length, and the count of such lines of each text."""
    lines, counts = [], []
    for text in texts:
        own = [x for x in (text or "").split("\n") if x and not x.isspace()]
        lines += own
        counts.append(len(own))
    counts = np.array(counts, np.int64)
    if not lines:
        return np.zeros((0, 3 * SHARES + 1)), np.zeros(0, np.int64), counts
    lengths = np.array([len(x) for x in lines])
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    small = np.frombuffer("".join(x.lower() if len(x.lower()) == len(x) else x for x in lines)
                          .encode("utf-32-le", "surrogatepass"), np.uint32)
    of = np.repeat(np.arange(len(lines)), lengths)
    kinds = np.bincount(of * 4 + character_classes()[codes], minlength=4 * len(lines)).reshape(-1, 4)
    capitals = np.bincount(of[codes != small], minlength=len(lines))
    _, numbers, n_words = distinct_words(lines)
    word_of = np.repeat(np.arange(len(lines)), n_words)
    repeats = np.zeros(len(numbers), bool)
    for back in (1, 2):
        repeats[back:] |= (numbers[back:] == numbers[:-back]) & (word_of[back:] == word_of[:-back])
    letters = kinds[:, LETTER]
    own = np.stack([
        capitals / np.maximum(letters, 1), kinds[:, 0] / lengths, kinds[:, NUMBER] / lengths, kinds[:, SPACE] / lengths,
        np.bincount(word_of[repeats], minlength=len(lines)) / n_words, np.minimum(np.log1p(lengths) / 10, 1),
        letters / lengths], axis=1)
    # the lines before and after, if they belong to the same text
    text_of = np.repeat(np.arange(len(counts)), counts)
    same = np.append(text_of[1:] == text_of[:-1], False)
    after = np.where(same[:, None], np.roll(own, -1, axis=0), own)
    before = np.where(np.roll(same, 1)[:, None], np.roll(own, 1, axis=0), own)
    return np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1), lengths, counts


def chain_marginals(evidence: np.ndarray, counts: np.ndarray, steps: np.ndarray,
                    weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, float]:
    """Each line's chance of being good, the expected count of each step, and the summed log partition.

    evidence: log odds of good for each line; counts: lines of each chain; steps: log weight of going
    from bad or good (row) to bad or good (column); weights: how much the step to each line counts, by
    default 1.  All chains advance together, line by line.
    """
    order = np.argsort(-counts, kind="stable")
    starts, sizes = (np.cumsum(counts) - counts)[order], counts[order]
    longest = int(sizes[0]) if len(sizes) else 0
    open_chains = np.searchsorted(-sizes, -np.arange(longest), side="left")
    forward, backward = np.zeros((len(evidence), 2)), np.zeros((len(evidence), 2))
    local = np.stack([np.zeros(len(evidence)), evidence], axis=1)
    log_z = 0.0
    move = np.exp(steps)

    def normal(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        top = np.logaddexp(x[:, 0], x[:, 1])
        return x - top[:, None], top

    for t in range(longest):
        at = starts[: open_chains[t]] + t
        into = np.log(np.exp(forward[at - 1]) @ move) if t else 0.0
        forward[at], top = normal(local[at] + into)
        log_z += float(top.sum())
    for t in range(longest - 2, -1, -1):
        at = starts[: open_chains[t + 1]] + t
        backward[at], _ = normal(np.log(np.exp(normal(local[at + 1] + backward[at + 1])[0]) @ move.T))
    both, _ = normal(forward + backward)
    expected = np.zeros((2, 2))
    if longest > 1:
        first = np.ones(len(evidence), bool)
        first[starts[: open_chains[0]]] = False
        later = np.flatnonzero(first)
        joint = forward[later - 1][:, :, None] + steps + (local[later] + backward[later])[:, None, :]
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        expected = joint.sum(axis=0) if weights is None else np.tensordot(weights[later], joint, 1)
    return np.exp(both[:, 1]), expected, log_z


@dataclass
class LineModel:
    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    #: Score of a text without any line.
    blank_score: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        found = []
        for start in range(0, len(texts), TEXTS):
            features, lengths, counts = line_features(texts[start : start + TEXTS])
            good, _, _ = chain_marginals((features - self.means) / self.scales @ self.weights, counts, self.steps)
            text_of = np.repeat(np.arange(len(counts)), counts)
            total = np.bincount(text_of, lengths, minlength=len(counts))
            share = np.bincount(text_of, lengths * good, minlength=len(counts)) / np.maximum(total, 1)
            found.append(np.where(total > 0, np.clip(share, 0, 1), self.blank_score))
        return np.concatenate([np.zeros(0), *found])


def fit_lines(labelled: DataFrame, fitted_documents: int = FITTED_DOCUMENTS) -> LineModel:
    """Learn from `doc_id`, `text` and `quality` (0 or 1): a document's lines carry its label.

    All lines of up to `fitted_documents` documents of each label are learned from; their evidence is held in
    memory at once.  Other labels and null texts teach nothing.  Without any labelled line every score is 0.5.
    """
    rows = labelled.select("doc_id", "text", "quality").filter("quality in (0, 1) and text is not null")
    place = F.row_number().over(Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = rows.select("doc_id", "quality").withColumn("place", place).filter(F.col("place") <= fitted_documents)
    # at most fitted_documents ids of either label
    sample = rows.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")

    def evidence(batch: pa.RecordBatch) -> pa.RecordBatch:
        features, _, counts = line_features(batch.column("text").to_pylist())
        ends = np.cumsum(counts)
        features = features.astype("<f4")
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "quality": batch.column("quality"), "lines": counts,
            "features": pa.array([features[e - n : e].tobytes() for e, n in zip(ends, counts, strict=True)], pa.binary())})

    kinds = dict(rows.dtypes)
    found = map_batches(sample, evidence, f"doc_id {kinds['doc_id']}, quality {kinds['quality']}, lines long, features binary",
                        "text").toPandas().sort_values("doc_id")
    share = labelled.filter("quality in (0, 1)").agg(F.avg("quality")).first()[0]
    base = 0.5 if share is None else float(share)
    found = found[found.lines > 0]
    width = 3 * SHARES + 1
    if not len(found):
        return LineModel(np.zeros(width), np.ones(width), np.zeros(width), np.zeros((2, 2)), 0.5)
    features = np.frombuffer(b"".join(found.features), "<f4").reshape(-1, width).astype(float)
    lines = found.lines.to_numpy()
    chains = -(-lines // CHAIN_LINES)
    counts = np.full(chains.sum(), CHAIN_LINES)
    counts[np.cumsum(chains) - 1] = lines - (chains - 1) * CHAIN_LINES
    weights = np.repeat(np.minimum(CHAIN_LINES / lines, 1), lines)
    return _fit(features, counts, np.repeat(found.quality.to_numpy(int), chains), weights / weights.sum(), base)


def _fit(features: np.ndarray, counts: np.ndarray, labels: np.ndarray, weights: np.ndarray, blank_score: float) -> LineModel:
    """Adam on the conditional likelihood of the line labels; counts and labels are those of the chains, weights of the lines."""
    means = weights @ features
    scales = np.sqrt(weights @ (features - means) ** 2) + 1e-3
    means[-1], scales[-1] = 0, 1
    x, target = (features - means) / scales, np.repeat(labels, counts).astype(float)
    later = np.ones(len(x), bool)
    later[np.cumsum(counts) - counts] = False
    pairs = np.diag([weights[later & (target == label)].sum() for label in (0, 1)])
    value, speed, size = np.zeros(x.shape[1] + 4), np.zeros(x.shape[1] + 4), np.zeros(x.shape[1] + 4)
    for step in range(1, STEPS + 1):
        good, expected, _ = chain_marginals(x @ value[:-4], counts, value[-4:].reshape(2, 2), weights)
        slope = np.append((weights * (target - good)) @ x, (pairs - expected).ravel()) - SHRINKAGE * value
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        value = value + STEP_SIZE * speed / (1 - 0.9**step) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return LineModel(means, scales, value[:-4], value[-4:].reshape(2, 2), blank_score)


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """All rows of `docs` with `score`, 0 to 1, higher for better texts; a column of that name is replaced.

    Only `text` is looked at.  Null and blank texts score as the learned share of good documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts.tolist()))

    return docs.withColumn("score", score("text"))
