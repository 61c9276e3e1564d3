"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to ``order`` bytes with the
counts of the byte that followed.  A byte is coded in the longest context that
the language has seen; a byte that is new there costs an escape and is coded in
the next shorter context, down to an even chance for all 256 bytes.  The counts
are frozen after training, so the cost of a byte is a fixed function of its
context and is kept in a table; a text's code length is the exact sum.  The
language with the shortest code wins.

Defined results for odd input: a null text or one without a letter is ``und``
with score 0; so is every text when no labelled text exists; languages tie in
alphabetical order; repeated rows get equal results; further input columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stay_analytics.llm.text import blocks, map_documents, utf8

UNDETERMINED = "und"


@dataclass(frozen=True)
class PpmSettings:
    """``train_docs`` bounds the expected number of training texts of a language and
    ``max_languages`` the languages learned (the most frequent ones);
    ``max_counts`` bounds the context counts collected for each language and
    ``max_contexts`` its contexts (rarer ones fall back to shorter ones), so what
    is known of a language does not depend on the others."""

    order: int = 4
    train_docs: int = 1500
    max_languages: int = 1000
    min_count: int = 2
    max_counts: int = 1_000_000
    max_contexts: int = 40_000
    block_bytes: int = 2_000_000


@dataclass
class PpmModel:
    """Cost in bits of each symbol after each context, for every language."""

    languages: list[str]
    symbol: np.ndarray  # byte -> symbol number
    child: np.ndarray  # context, older symbol -> longer context; the last row is "none"
    own: np.ndarray  # language, context -> its longest part that the language knows, as a place in ``bits``
    bits: list[np.ndarray]  # for each language the costs of all symbols, one known context after the other
    order: int


def _grams(data: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` bytes that end at each position as one integer; zeros stand before the text."""
    padded = np.concatenate((np.zeros(width - 1, np.int64), data.astype(np.int64)))
    code = np.zeros(len(data), np.int64)
    for k in range(width):
        code = (code << 8) | padded[k : k + len(data)]
    return code


def context_counts(labelled: DataFrame, settings: PpmSettings) -> DataFrame:
    """How often each byte string of ``order + 1`` bytes occurs, by language."""
    width = settings.order + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                data = [np.frombuffer(utf8(text), np.uint8) for text in texts]
                for begin, end in blocks(map(len, data), settings.block_bytes):
                    codes = np.concatenate([_grams(d, width) for d in data[begin:end]])
                    gram, n = np.unique(codes, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": gram, "n": n})

    parts = labelled.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
    return parts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def training_texts(docs: DataFrame, settings: PpmSettings) -> DataFrame:
    """About ``train_docs`` texts of each language, picked by a hash of the text."""
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    totals = docs.where(F.col("lang").isNotNull()).groupBy("lang").agg(F.count("*").alias("total"))
    learned = totals.orderBy(F.desc("total"), "lang").limit(settings.max_languages)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    return usable.join(F.broadcast(learned), "lang").where(draw < F.lit(settings.train_docs) / F.col("total"))


def fit(docs: DataFrame, settings: PpmSettings | None = None) -> PpmModel:
    """Learn the context trees from the columns ``doc_id``, ``text`` and ``lang``."""
    limits = settings or PpmSettings()
    counts = context_counts(training_texts(docs.select("doc_id", "text", "lang"), limits), limits)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    frequent = counts.where(F.col("n") >= limits.min_count).withColumn("place", place)
    return build(frequent.where(F.col("place") <= limits.max_counts).drop("place").toPandas(), limits)


def _last(code: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes of byte strings."""
    return code & ((1 << 8 * length) - 1)


def _known_contexts(code: np.ndarray, n: np.ndarray, settings: PpmSettings) -> list[np.ndarray]:
    """Sorted contexts of one language by length; a longer one is kept only if the next shorter one is."""
    kept = [np.zeros(1, np.int64)]
    for length in range(1, settings.order + 1):
        context, at = np.unique(_last(code >> 8, length), return_inverse=True)
        total = np.bincount(at, n, minlength=len(context))
        total[~np.isin(_last(context, length - 1), kept[-1])] = 0
        left = max(0, settings.max_contexts - sum(map(len, kept)))
        common = np.argsort(-total, kind="stable")[:left]
        kept.append(np.sort(context[common[total[common] > 0]]))
    return kept


def _costs(code: np.ndarray, n: np.ndarray, kept: list[np.ndarray], symbol: np.ndarray, width: int) -> np.ndarray:
    """Bits of every symbol after each context of one language."""
    chance = [np.full((1, width), 1 / 256)]
    for length, keys in enumerate(kept):
        below = chance[-1][np.searchsorted(kept[length - 1], _last(keys, length - 1))] if length else chance.pop()
        context = _last(code >> 8, length)
        slot = np.minimum(np.searchsorted(keys, context), max(0, len(keys) - 1))
        mine = keys[slot] == context if len(keys) else np.zeros(len(code), bool)
        seen = np.bincount(slot[mine] * width + symbol[code[mine] & 255], n[mine], minlength=len(keys) * width)
        seen = seen.reshape(len(keys), width)
        total = seen.sum(1, keepdims=True)
        kinds = (seen > 0).sum(1, keepdims=True)
        chance.append(np.where(seen > 0, seen, kinds * below) / (total + kinds))
    return -np.log2(np.concatenate(chance)).astype(np.float32).ravel()


def build(counts: pd.DataFrame, settings: PpmSettings) -> PpmModel:
    """The model from counts of byte strings (``lang``, ``gram``, ``n``)."""
    order = settings.order
    used = np.unique(counts["gram"].to_numpy(np.int64) & 255)
    symbol = np.zeros(256, np.int64)  # symbol 0 stands for every byte not seen in training
    symbol[used] = np.arange(1, len(used) + 1)
    width = len(used) + 1
    languages, known, bits = [], [], []
    for lang, mine in counts.groupby("lang", sort=True):
        code, n = mine["gram"].to_numpy(np.int64), mine["n"].to_numpy(np.int64)
        languages.append(lang)
        known.append(_known_contexts(code, n, settings))
        bits.append(_costs(code, n, known[-1], symbol, width))
    # One tree holds the contexts of all languages, so that a text is walked once.
    every = [np.unique(np.concatenate([np.zeros(0, np.int64), *(k[length] for k in known)])) for length in range(order + 1)]
    start = np.cumsum([0, *map(len, every)])
    child = np.full((start[-1] + 1, width), start[-1], np.int32)
    own = np.zeros((len(languages), start[-1]), np.int32)
    for length in range(1, order + 1):
        context, at = every[length], np.arange(start[length], start[length + 1])
        parent = start[length - 1] + np.searchsorted(every[length - 1], _last(context, length - 1))
        child[parent, symbol[context >> 8 * (length - 1)]] = at
        for row, kept in zip(own, known, strict=True):
            row[at] = row[parent]
            rows = sum(map(len, kept[:length])) + np.arange(len(kept[length]))
            row[start[length] + np.searchsorted(context, kept[length])] = rows * width
    child[:, 0] = start[-1]
    return PpmModel(languages, symbol.astype(np.uint8), child, own, bits, order)


def code_lengths(texts: list[bytes], model: PpmModel) -> np.ndarray:
    """Bits that each language needs for each text."""
    gap = b"\0" * model.order
    data = np.frombuffer(gap + gap.join(texts), np.uint8)
    length = np.array([len(t) for t in texts], np.int64)
    start = np.cumsum(length + model.order) - length
    symbols = model.symbol[data]
    none = len(model.child) - 1
    flat = model.child.ravel()
    width = np.int64(model.child.shape[1])
    size = len(symbols) - model.order
    walk = np.zeros(size, np.int32)
    context = np.zeros(size, np.int32)
    for back in range(1, model.order + 1):
        older = symbols[model.order - back : len(symbols) - back]
        walk = flat[walk * width + older]
        context = np.where(walk == none, context, walk)
    at = start - model.order
    lengths = np.zeros((len(texts), len(model.languages)))
    total = np.zeros(size + 1)
    for k, bits in enumerate(model.bits):
        np.cumsum(bits[model.own[k][context] + symbols[model.order :]], dtype=np.float64, out=total[1:])
        lengths[:, k] = total[at + length] - total[at]
    return lengths


def identify(docs: DataFrame, model: PpmModel, settings: PpmSettings | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (posterior under equal priors) to each row's ``doc_id``."""
    limits = settings or PpmSettings()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ppm = shared.value
        names = np.array([*ppm.languages, UNDETERMINED], object)
        for batch in batches:
            texts = [utf8(text) for text in batch["text"]]
            for begin, end in blocks(map(len, texts), limits.block_bytes):
                best = np.full(end - begin, len(ppm.languages))
                chance = np.zeros(end - begin)
                if ppm.languages:
                    bits = code_lengths(texts[begin:end], ppm)
                    best = np.where(batch["has_letter"].iloc[begin:end], bits.argmin(1), best)
                    odds = np.exp2(np.minimum(0, bits.min(1, keepdims=True) - bits))
                    chance = np.where(best < len(ppm.languages), 1 / odds.sum(1), 0.0)
                yield pd.DataFrame(
                    {"doc_id": batch["doc_id"].iloc[begin:end], "lang_pred": names[best], "score": chance}
                )

    columns = docs.select("doc_id", "text", has_letter.alias("has_letter"))
    return map_documents(columns, score, "doc_id long, lang_pred string, score double")
