"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad; features of the line and its neighbours and the state of the
line before speak for either.  The probability that a line is good, from the
forward-backward pass, weighs with the line's length in the quality of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.session import configure

SAMPLE = 6000  # labelled documents to learn from
SAMPLE_CHARS, SAMPLE_LINES = 20_000, 200  # longer ones are not learnt from, but are scored whole
OWN = 13  # features of a line itself


def _features_of(line: str, earlier: set[str]) -> tuple[float, ...]:
    words = line.split()
    if not words:
        return (1.0,) + (0.0,) * (OWN - 1)
    n, size = len(words), len(line)
    repeated = line in earlier
    earlier.add(line)
    return (
        0.0,
        1.0,
        min(n, 50) / 50,
        float(n < 4),
        sum(map(str.isupper, words)) / n,
        min(1.0, sum(map(line.count, "#*$%&<>^~=")) / n),
        min(1.0, (line.count("|") + line.count("•")) / n),
        min(1.0, (line.count("!") + line.count("?")) / n),
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(words)) / n,
        float(line.rstrip()[-1] in ".!?…\"'»)"),
        float(repeated),
        min(1.0, abs(size / n - 6) / 6),
    )


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text's lines with those of their neighbours, and the lines' lengths."""
    lines, earlier = (text or "").split("\n"), set()
    own = np.array([_features_of(line, earlier) for line in lines])
    edge = np.zeros((1, OWN))
    around = np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])
    return around, np.array([len(line) + 1.0 for line in lines])


@dataclass
class LineModel:
    """Weights for a line being good, transition scores (bad and good by bad and good), and
    what turns the share of good text into a probability."""

    weights: np.ndarray
    steps: np.ndarray
    slope: float = 1.0
    offset: float = 0.0


def forward_backward(good: np.ndarray, steps: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of good for every line, and the expected transitions.

    ``good`` holds the lines' scores, text after text, ``sizes`` the lines of each text.
    All texts advance together, a line at a time.
    """
    scores = np.stack([np.zeros_like(good), good], axis=1)
    by_size = np.argsort(-sizes, kind="stable")
    first, sizes = (np.cumsum(sizes) - sizes)[by_size], sizes[by_size]
    longer = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0) + 1), side="right")  # texts with line t
    ahead, behind = scores.copy(), np.zeros_like(scores)
    for t in range(1, len(longer)):
        at = first[: longer[t]] + t
        ahead[at] += np.logaddexp(ahead[at - 1, :1] + steps[0], ahead[at - 1, 1:] + steps[1])
    for t in range(len(longer) - 1, 0, -1):
        at = first[: longer[t]] + t
        after = behind[at] + scores[at]
        behind[at - 1] = np.logaddexp(after[:, :1] + steps[:, 0], after[:, 1:] + steps[:, 1])
    both = ahead + behind
    total = np.logaddexp(both[:, 0], both[:, 1])
    inner = np.ones(len(good), dtype=bool)
    inner[first] = False
    at = np.flatnonzero(inner)
    pairs = ahead[at - 1, :, None] + steps + (scores[at] + behind[at])[:, None, :] - total[at, None, None]
    return np.exp(both[:, 1] - total), np.exp(pairs).sum(axis=0)


def _ascend(gradient, start: np.ndarray, rounds: int, rate: float) -> np.ndarray:
    """Gradient ascent with steps scaled by running means (Adam)."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, rounds + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x += rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-9)
    return x


def learn(texts: list[str | None], labels: np.ndarray) -> LineModel:
    """Fits the field to documents labelled 1 (good) or 0.

    Lines start with the label of their document.  Then lines of bad documents that look
    good become good, except for the worst line of each, and the field is fitted again.
    """
    found = [line_features(t) for t in texts]
    if not found:
        return LineModel(np.zeros(3 * OWN), np.zeros((2, 2)))
    x, lengths = np.vstack([f for f, _ in found]), np.concatenate([n for _, n in found])
    sizes = np.array([len(n) for _, n in found])
    first = np.cumsum(sizes) - sizes
    state = np.repeat(labels.astype(int), sizes)
    inner = np.ones(len(x), dtype=bool)
    inner[first] = False
    later = np.flatnonzero(inner)
    solution = np.zeros(3 * OWN + 4)
    for _ in range(2):
        seen = np.bincount(2 * state[later - 1] + state[later], minlength=4)

        def gradient(p: np.ndarray, state: np.ndarray = state, seen: np.ndarray = seen) -> np.ndarray:
            chance, steps = forward_backward(x @ p[:-4], p[-4:].reshape(2, 2), sizes)
            return (np.append(x.T @ (state - chance), seen - steps.ravel()) - 0.5 * p) / len(x)

        solution = _ascend(gradient, solution, 120, 0.1)
        chance = forward_backward(x @ solution[:-4], solution[-4:].reshape(2, 2), sizes)[0]
        worst = chance == np.repeat(np.minimum.reduceat(chance, first), sizes)
        state = np.where(np.repeat(labels == 1, sizes), 1, (chance > 0.5) & ~worst).astype(int)
    model = LineModel(solution[:-4], solution[-4:].reshape(2, 2))
    share = _logit(_good_share(model, x, lengths, sizes))
    step = lambda p: np.array([f(labels - _sigmoid(p[0] * share + p[1])) for f in (lambda e: e @ share, np.sum)]) / len(share) - 1e-4 * p
    model.slope, model.offset = map(float, _ascend(step, np.array([1.0, 0.0]), 500, 0.05))
    return model


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _logit(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 0.001, 0.999)
    return np.log(share / (1 - share))


def _good_share(model: LineModel, x: np.ndarray, lengths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per text, the mean probability of good over its lines, weighted by length."""
    chance = forward_backward(x @ model.weights, model.steps, sizes)[0]
    first = np.cumsum(sizes) - sizes
    return np.add.reduceat(chance * lengths, first) / np.add.reduceat(lengths, first)


def score(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the document is good, for all rows of
    ``docs(doc_id, text)``.  Null texts count as empty, which is one line without words."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.iloc[at : at + 500]
                found = [line_features(t) for t in some["text"]]
                x, lengths = np.vstack([f for f, _ in found]), np.concatenate([n for _, n in found])
                share = _good_share(model, x, lengths, np.array([len(n) for _, n in found]))
                yield pd.DataFrame({"doc_id": some["doc_id"], "score": _sigmoid(model.slope * _logit(share) + model.offset)})

    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {id_type}, score double")


def learn_from(labelled: DataFrame, sample: int = SAMPLE) -> LineModel:
    """A model from at most ``sample`` rows of ``labelled(doc_id, text, label)``, chosen by a
    hash of the id.  Rows without a label are left out."""
    usable = labelled.where(
        F.col("label").isin(0, 1) & (F.length(F.coalesce("text", F.lit(""))) <= SAMPLE_CHARS)
        & (F.size(F.split(F.coalesce("text", F.lit("")), "\n")) <= SAMPLE_LINES)
    )
    rows = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("text", "label").toPandas()
    return learn(rows["text"].tolist(), rows["label"].to_numpy(dtype=float))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of all ``documents``, learnt from two thirds of ``labels`` (by a checksum of the id)."""
    configure(spark)
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out)
    labels = labels.select(F.col("doc_id").alias("labelled_id"), F.col("quality").alias("label"))
    # The smallest hashes among the labels, with room for documents that are missing or too long.
    chosen = labels.where("label is not null").orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(2 * SAMPLE)
    labelled = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    scored = score(docs, learn_from(labelled))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
