"""Toxicity classifier: a convolutional network over hashed words.

A text becomes a sequence of hashed words; a word's embedding is the sum of
those of the word and of its first letters, so that inflected forms share what
is learned.  Filters of several widths slide over the word embeddings, each filter keeps its largest response in the text,
and a logistic layer weighs these.  Training runs in numpy on a bounded,
class-balanced sample of labelled texts; scoring covers every word of every
text, and all labelled texts count for the decision threshold.  Texts differ by language in how strongly they respond, so the decision
threshold is calibrated per language and folded into the score: 0.5 is always
the threshold.  The language is guessed from the function words of the text, so
no column other than the text influences a score.

Defined results for odd input: a null or empty text scores like a text without
any known word; without labels of both kinds every text scores 0; conflicting
labels of one document count as toxic; null labels are left out; repeated rows
get equal results; further input columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.llm.sample import fit_in_task, labelled_sample
from stay_analytics.llm.text import blocks, plain_words

#: Frequent function words by language, for choosing a decision threshold.
FUNCTION_WORDS = {
    "de": "der die das und ist nicht mit ein eine zu den auf",
    "en": "the of and to in is that it was with are this",
    "es": "el los las que y en del una por con se su",
    "fr": "le la les et des est une dans qui avec pour du",
}
PADDING, RARE = 0, 1  # embedding rows: the gap between texts, and words too rare to learn
BITS = 16  # of a hash; a word's code holds one for the word and one for each prefix
BUCKETS = 1 << BITS
PREFIX_BYTES = (4, 5)
PARTS = 1 + len(PREFIX_BYTES)
LOGIT_STEPS, MOST_LOGIT = 256, 30  # resolution and range in which thresholds are sought


@dataclass(frozen=True)
class ToxicitySettings:
    """``train_docs`` bounds the expected training texts of each class and
    ``train_words`` their length (longer ones are left out of training only)."""

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    train_docs: int = 2500
    train_words: int = 5000
    least_texts: int = 3
    steps: int = 300
    batch: int = 32
    rate: float = 0.005
    seed: int = 7
    block_words: int = 300_000


@dataclass
class ToxicityModel:
    """Weights of the network; ``row`` maps the hashes in a word's code to embeddings."""

    row: np.ndarray
    embedding: np.ndarray
    kernels: list[np.ndarray]  # by width: (width, dimensions, filters)
    bias: np.ndarray
    out: np.ndarray
    out_bias: float
    thresholds: np.ndarray  # by guessed language, the last one for none


class _Codes(dict):
    """Code of each word, remembered for the frequent ones."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        code = zlib.crc32(word) % BUCKETS
        for k, size in enumerate(PREFIX_BYTES, 1):
            code |= zlib.crc32(word[:size]) % BUCKETS << BITS * k
        self[word] = code
        return code


def word_codes(text: str | None, memory: _Codes) -> np.ndarray:
    """Codes of the lower-case words of a text, without punctuation."""
    return np.array(list(map(memory.__getitem__, plain_words(text))), np.int64)


def _buckets(codes: np.ndarray) -> np.ndarray:
    """The hashes in each code, each kind in a range of its own."""
    return np.stack([(codes >> BITS * k & BUCKETS - 1) + BUCKETS * k for k in range(PARTS)], axis=-1)


def _language_votes() -> np.ndarray:
    votes = np.zeros((BUCKETS, len(FUNCTION_WORDS)), np.float32)
    for k, words in enumerate(FUNCTION_WORDS.values()):
        for word in words.split():
            votes[zlib.crc32(word.encode()) % BUCKETS, k] = 1
    return votes


def _joined(texts: list[np.ndarray], gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts in one array with ``gap`` fillers (-1) after each, and where each begins and ends.

    An empty text is one filler long, so that it too has a response.
    """
    size = np.array([max(1, len(t)) for t in texts], np.int64)
    start = np.concatenate(([0], np.cumsum(size + gap)[:-1]))
    joined = np.full(int((size + gap).sum()), -1, np.int64)
    for at, text in zip(start.tolist(), texts, strict=True):
        joined[at : at + len(text)] = text
    return joined, start, start + size


def _rows(joined: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """Embedding rows of joined codes."""
    return np.where(joined[:, None] < 0, PADDING, model.row[_buckets(joined)])


class _Network:
    """Forward and backward pass over a batch of joined texts."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.widths = [k.shape[0] for k in model.kernels]
        self.gap = max(self.widths)

    def responses(self, rows: np.ndarray, start: np.ndarray, end: np.ndarray, where: bool = False):
        """Largest response of every filter in every text, and optionally its position."""
        vectors = sum(self.model.embedding[rows[:, k]] for k in range(PARTS))
        best, places = [], []
        cuts = np.column_stack((start, end)).ravel()
        for width, kernel in zip(self.widths, self.model.kernels, strict=True):
            size = len(rows) - width + 1
            out = vectors[:size] @ kernel[0]
            for k in range(1, width):
                out += vectors[k : k + size] @ kernel[k]
            top = np.maximum.reduceat(out, cuts, axis=0)[::2]
            best.append(top)
            if where:
                text = np.repeat(np.arange(len(start)), end - start)
                inside = np.concatenate([np.arange(a, b) for a, b in zip(start, end, strict=True)])
                at, which = np.nonzero(out[inside] == top[text])
                place = np.zeros(top.shape, np.int64)
                place[text[at][::-1], which[::-1]] = inside[at][::-1]
                places.append(place)
        return np.concatenate(best, axis=1), places

    def logits(self, best: np.ndarray) -> np.ndarray:
        return np.maximum(0, best + self.model.bias) @ self.model.out + self.model.out_bias


def _train(model: ToxicityModel, texts: list[np.ndarray], labels: np.ndarray, settings: ToxicitySettings) -> None:
    """Fit all weights by Adam on the logistic loss."""
    net = _Network(model)
    weights = [model.embedding, *model.kernels, model.bias, model.out]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    chance = np.random.default_rng(settings.seed)
    step = 0
    while step < settings.steps:
        shuffled = chance.permutation(len(texts))
        for begin in range(0, len(texts), settings.batch):
            pick = shuffled[begin : begin + settings.batch]
            codes, start, end = _joined([texts[i] for i in pick], net.gap)
            rows = _rows(codes, model)
            best, places = net.responses(rows, start, end, where=True)
            hidden = np.maximum(0, best + model.bias)
            error = (1 / (1 + np.exp(-net.logits(best))) - labels[pick]) / len(pick)
            back = np.outer(error, model.out) * (hidden > 0)
            slopes = [np.zeros_like(w) for w in weights]
            for k, (kernel, place) in enumerate(zip(model.kernels, places, strict=True)):
                mine = back[:, k * settings.filters : (k + 1) * settings.filters]
                for shift in range(kernel.shape[0]):
                    words = rows[place + shift]
                    slopes[1 + k][shift] = np.einsum("nf,nfd->df", mine, model.embedding[words].sum(-2))
                    step_back = mine[:, :, None] * kernel[shift].T[None]
                    np.add.at(slopes[0], words, step_back[:, :, None])
            slopes[-2][:] = back.sum(0)
            slopes[-1][:] = hidden.T @ error
            slopes[0][PADDING] = 0
            model.out_bias -= settings.rate * float(error.sum())
            step += 1
            for w, slope, (mean, square) in zip(weights, slopes, moments, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                w -= settings.rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)


def _start(texts: list[np.ndarray], labels: np.ndarray, settings: ToxicitySettings) -> ToxicityModel:
    """Starting weights; the first embedding dimension holds each word's log odds of the toxic class."""
    has = np.zeros((2, BUCKETS * PARTS))
    for text, label in zip(texts, labels.astype(int), strict=True):
        has[label, np.unique(_buckets(text))] += 1
    known = np.flatnonzero(has.sum(0) >= settings.least_texts)
    row = np.full(BUCKETS * PARTS, RARE, np.int32)
    row[known] = np.arange(len(known)) + 2
    chance = np.random.default_rng(settings.seed)
    embedding = chance.normal(0, 0.02, (len(known) + 2, settings.dimensions)).astype(np.float32)
    total = np.bincount(labels.astype(int), minlength=2)[:, None]
    share = (has[:, known] + 4 * total / total.sum()) / total
    embedding[2:, 0] = np.log(share[1] / share[0]) / 2
    embedding[:2] = 0
    kernels = [chance.normal(0, 0.2, (w, settings.dimensions, settings.filters)).astype(np.float32) for w in settings.widths]
    for kernel in kernels:
        kernel[0, 0] = np.abs(kernel[0, 0]) + 0.2
    count = settings.filters * len(kernels)
    bias, output = np.zeros(count, np.float32), np.full(count, 0.1, np.float32)
    return ToxicityModel(row, embedding, kernels, bias, output, 0.0, np.zeros(len(FUNCTION_WORDS) + 1))


def _best_threshold(logits: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    """Midpoint of the gap between texts that leaves the least weight on the wrong side."""
    order = np.argsort(logits, kind="stable")
    value, label, w = logits[order], toxic[order], weight[order]
    missed = np.concatenate(([0], np.cumsum(w * label)))
    alarms = np.concatenate((np.cumsum((w * ~label)[::-1])[::-1], [0]))
    edge = np.concatenate(([value[0] - 1], value, [value[-1] + 1]))
    gap = np.diff(edge)
    wrong = np.where(gap > 0, missed + alarms, np.inf)  # equal responses are on one side
    cuts = np.flatnonzero(wrong <= wrong.min() + 1e-9)
    widest = cuts[np.argmax(gap[cuts])]
    return float(edge[widest] + edge[widest + 1]) / 2


def logits_and_language(texts: list[np.ndarray], model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """Raw network output and guessed language number of texts of word codes."""
    net = _Network(model)
    joined, start, end = _joined(texts, net.gap)
    best, _ = net.responses(_rows(joined, model), start, end)
    votes = _language_votes()[joined & BUCKETS - 1]
    votes[joined < 0] = 0
    total = np.add.reduceat(votes, np.column_stack((start, end)).ravel(), axis=0)[::2]
    return net.logits(best), np.where(total.max(1) > 0, total.argmax(1), len(FUNCTION_WORDS))


def fit(sample: pd.DataFrame, settings: ToxicitySettings | None = None) -> ToxicityModel | None:
    """Train on rows of ``text``, ``toxic`` (0 or 1) and ``weight`` (rows each stands for).

    A fifth of the rows only calibrates first thresholds, which :func:`calibrate` replaces
    by those of all labelled documents.  ``None`` when a class is missing.
    """
    limits = settings or ToxicitySettings()
    memory = _Codes()
    sample = sample.drop_duplicates(["text", "toxic"])
    texts = [word_codes(t, memory) for t in sample["text"]]
    usable = [i for i, t in enumerate(texts) if 0 < len(t) <= limits.train_words]
    texts = [texts[i] for i in usable]
    toxic = sample["toxic"].to_numpy(np.int64)[usable]
    weight = sample["weight"].to_numpy(float)[usable]
    if len(set(toxic.tolist())) < 2:
        return None
    check = np.arange(len(texts)) % 5 == 4
    learn = np.flatnonzero(~check)
    if len(set(toxic[learn].tolist())) < 2:
        learn = np.arange(len(texts))
    model = _start([texts[i] for i in learn], toxic[learn], limits)
    _train(model, [texts[i] for i in learn], toxic[learn], limits)
    logits, language = logits_and_language(texts, model)
    model.thresholds[:] = _best_threshold(logits, toxic == 1, weight)
    for k in range(len(FUNCTION_WORDS)):
        mine = language == k
        if min(toxic[mine & check].sum(), (1 - toxic[mine & check]).sum()) >= 20:
            model.thresholds[k] = _best_threshold(logits[mine & check], toxic[mine & check] == 1, weight[mine & check])
    return model


def fit_tables(docs: DataFrame, labels: DataFrame, settings: ToxicitySettings | None = None) -> ToxicityModel | None:
    """Train on a sample of the documents that ``labels`` (``doc_id``, ``toxic``) marks; calibrate on all of them."""
    limits = settings or ToxicitySettings()
    marked = labels.where(F.col("toxic").isin(0, 1))
    sample = labelled_sample(docs, marked, "toxic", limits.train_docs)
    model = fit_in_task(sample, lambda rows: fit(rows.sort_values(["doc_id", "text"], ignore_index=True), limits))
    if model is not None:
        calibrate(model, docs, marked, limits)
    return model


def calibrate(model: ToxicityModel, docs: DataFrame, labels: DataFrame, settings: ToxicitySettings) -> None:
    """Set the thresholds to those that put the fewest of all labelled documents on the wrong side.

    The network's responses are counted in steps of ``1 / LOGIT_STEPS``, so what comes
    to the driver is bounded.  Texts are not shuffled: only their responses meet the labels.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("response int, language int")
    def respond(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        memory = _Codes()
        for batch in batches:
            found = [np.zeros((0, 2), np.int64)]
            for begin, end in blocks((len(t or "") // 6 for t in batch), settings.block_words):
                words = [word_codes(t, memory) for t in batch.iloc[begin:end]]
                logits, language = logits_and_language(words, shared.value)
                steps = np.round(np.clip(logits, -MOST_LOGIT, MOST_LOGIT) * LOGIT_STEPS)
                found.append(np.column_stack((steps.astype(np.int64), language)))
            yield pd.DataFrame(np.concatenate(found), columns=["response", "language"])

    known = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    answers = docs.select("doc_id", respond("text").alias("answer")).join(known, "doc_id")
    counts = answers.groupBy("answer.response", "answer.language", "toxic").agg(F.count("*").alias("n")).toPandas()
    counts = counts.sort_values(["response", "language", "toxic"])
    logits, toxic = counts["response"].to_numpy() / LOGIT_STEPS, counts["toxic"].to_numpy() == 1
    language, n = counts["language"].to_numpy(), counts["n"].to_numpy(float)
    model.thresholds[:] = _best_threshold(logits, toxic, n)
    for k in range(len(FUNCTION_WORDS)):
        mine = language == k
        if min(n[mine & toxic].sum(), n[mine & ~toxic].sum()) >= 20:
            model.thresholds[k] = _best_threshold(logits[mine], toxic[mine], n[mine])


def score(
    docs: DataFrame, model: ToxicityModel | None, settings: ToxicitySettings | None = None, column: str = "score"
) -> DataFrame:
    """Every input row with one more column: 0.5 or more for toxic texts."""
    limits = settings or ToxicitySettings()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxic_chance(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        network = shared.value
        memory = _Codes()
        for batch in batches:
            if network is None:
                yield pd.Series(np.zeros(len(batch)))
                continue
            chances = [np.zeros(0)]
            for begin, end in blocks((len(t or "") // 6 for t in batch), limits.block_words):
                words = [word_codes(t, memory) for t in batch.iloc[begin:end]]
                logits, language = logits_and_language(words, network)
                chances.append(1 / (1 + np.exp(np.clip(network.thresholds[language] - logits, -500, 500))))
            yield pd.Series(np.concatenate(chances))

    return docs.withColumn(column, toxic_chance("text"))
