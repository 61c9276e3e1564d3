"""Finds benchmark items that leaked into training documents.

The items are kept in an inverted index with BM25 weights.  Every document is
cut into overlapping passages, and every passage is a query: block-max WAND
retrieves all items whose score is above the threshold.  Scores are shares of
what the item itself would score, so one threshold suits long and short items.
A passage is not searched when the best weights of its words cannot reach the
threshold, or when it shares too few word sequences with all items together for
any of them to be confirmed.  An item found this way counts as leaked only
if word sequences of both its question and its answer occur there.

Defined results for odd input: null or empty texts match nothing; items without
words are never found; repeated items or documents are each reported; without
items the result is empty; further input columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.llm.text import blocks, map_documents, plain_words

SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


@dataclass(frozen=True)
class LeakSettings:
    """``shard_items`` bounds the items indexed at once; more items mean more passes over the documents."""

    passage_words: int = 128
    step: int = 64
    threshold: float = 0.5
    overlap: float = 0.5
    gram: int = 3
    block_items: int = 16
    shard_items: int = 20_000
    k1: float = 1.2
    b: float = 0.75


@dataclass
class Postings:
    """Items that hold a word, in order, with their weights and the best weight of each block."""

    items: list[int] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    block_best: list[float] = field(default_factory=list)
    best: float = 0.0


def split_item(text: str | None) -> tuple[str, str]:
    """Question and answer of an item that is one text: its last sentence is the answer.

    A single sentence is cut in half.
    """
    sentences = re.findall(r"[^.?!\n]*[.?!\n]+|[^.?!\n]+$", text or "")
    sentences = [s for s in sentences if s.strip(" .?!\n")]
    if len(sentences) > 1:
        return "".join(sentences[:-1]), sentences[-1]
    words = (text or "").split()
    return " ".join(words[: len(words) // 2]), " ".join(words[len(words) // 2 :])


@dataclass
class WordCounts:
    """Number of items, of their words, and of the items that hold each word."""

    items: int = 0
    words: int = 0
    holding: Counter[bytes] = field(default_factory=Counter)

    def add(self, texts: Iterable[list[bytes]]) -> WordCounts:
        for text in texts:
            self.items += 1
            self.words += len(text)
            self.holding.update(set(text))
        return self


class ItemIndex:
    """Inverted index of benchmark items (``item_id``, question, answer).

    Where the items are only a part of a benchmark, ``counts`` are those of all
    its items, so that scores do not depend on how it is divided.
    """

    def __init__(self, items: list[tuple[int, str, str]], settings: LeakSettings, counts: WordCounts | None = None):
        self.settings = settings
        self.ids = [item_id for item_id, _, _ in items]
        self.parts = [(plain_words(q), plain_words(a)) for _, q, a in items]
        self.postings: dict[bytes, Postings] = defaultdict(Postings)
        words = [q + a for q, a in self.parts]
        counts = counts or WordCounts().add(words)
        mean = max(1.0, counts.words / max(1, counts.items))
        held = {w: counts.holding[w] for text in words for w in text}
        rarity = {w: np.log(1 + (counts.items - n + 0.5) / (n + 0.5)) for w, n in held.items()}
        for item, text in enumerate(words):
            k = settings.k1 * (1 - settings.b + settings.b * len(text) / mean)
            weights = {w: float(rarity[w] * n * (settings.k1 + 1) / (n + k)) for w, n in Counter(text).items()}
            # A passage that is a whole step inside a long item still reaches the full score.
            whole = sum(weights.values()) * min(1.0, settings.step / max(1, len(text)))
            for word, weight in weights.items():
                found = self.postings[word]
                found.items.append(item)
                found.weights.append(weight / whole)
        self.postings = dict(self.postings)
        for found in self.postings.values():
            size = settings.block_items
            found.block_best = [max(found.weights[i : i + size]) for i in range(0, len(found.items), size)]
            found.best = max(found.block_best)
        self.number = {word: i for i, word in enumerate(self.postings)}
        self.bounds = np.array([p.best for p in self.postings.values()] + [0.0])
        self.least = settings.threshold - self._set_common_words_aside()
        grams = [[self._grams(self._codes(part)) for part in parts] for parts in self.parts]
        self.grams = np.unique(np.concatenate([g for item in grams for g in item] + [np.zeros(0, np.int64)]))
        needed = [sum(int(np.ceil(settings.overlap * len(np.unique(g)))) for g in item) for item in grams]
        self.least_grams = min(needed, default=1)
        self.longest = max(map(len, words), default=0)

    def _codes(self, words: list[bytes]) -> np.ndarray:
        """Word numbers; words of no item share the last one."""
        return np.array([self.number.get(w, len(self.number)) for w in words], np.int64)

    def _grams(self, codes: np.ndarray) -> np.ndarray:
        """One integer for each word sequence; -1 where a word belongs to no item."""
        size, count = self.settings.gram, max(0, len(codes) - self.settings.gram + 1)
        known, code = np.ones(count, bool), np.zeros(count, np.int64)
        for k in range(size):
            part = codes[k : k + count]
            known &= part < len(self.number)
            code = code * (len(self.number) + 1) + part
        return np.where(known, code, -1)

    def _set_common_words_aside(self) -> float:
        """Give the most common words no part in the first bound of a passage.

        They are chosen such that no item gets more than half of the threshold
        from all of them together; that most is returned, and a passage whose
        other words cannot supply the rest is safely dismissed.
        """
        from_common = np.zeros(len(self.ids))
        for word, found in sorted(self.postings.items(), key=lambda p: -len(p[1].items)):
            after = from_common[found.items] + found.weights
            if after.max() <= self.settings.threshold / 2:
                from_common[found.items] = after
                self.bounds[self.number[word]] = 0.0
        return float(from_common.max(initial=0.0))

    def search(self, words: set[bytes]) -> list[tuple[int, float]]:
        """All items whose score for these words reaches the threshold (block-max WAND)."""
        least, size = self.settings.threshold, self.settings.block_items
        cursors = [[p.items[0], 0, p] for w in words if (p := self.postings.get(w))]
        found, end = [], len(self.ids)

        def move(cursor: list, item: int) -> None:
            """To the first posting at or after ``item``."""
            at, items = cursor[1], cursor[2].items
            while at < len(items) and items[at] < item:
                skip = at + size
                at = skip if skip < len(items) and items[skip] < item else at + 1
            cursor[0], cursor[1] = (items[at] if at < len(items) else end), at

        while True:
            cursors.sort(key=lambda c: c[0])
            total, pivot = 0.0, -1
            for k, (item, _, postings) in enumerate(cursors):
                if item == end:
                    break
                total += postings.best
                if total >= least:
                    pivot = k
                    break
            if pivot < 0:
                return found
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            ahead = cursors[: pivot + 1]
            for cursor in ahead:
                if cursor[0] < item:
                    move(cursor, item)
            live = [c for c in ahead if c[0] < end]
            if sum(c[2].block_best[c[1] // size] for c in live) >= least:
                score = sum(c[2].weights[c[1]] for c in live if c[0] == item)
                if score >= least:
                    found.append((item, score))
                beyond = item + 1
            else:
                # No item before the first block end can reach the threshold.
                ends = [c[2].items[min((c[1] // size + 1) * size, len(c[2].items)) - 1] + 1 for c in live]
                later = cursors[pivot + 1][0] if pivot + 1 < len(cursors) else end
                beyond = max(item + 1, min([*ends, later]))
            for cursor in live:
                if cursor[0] < beyond:
                    move(cursor, beyond)

    def overlap(self, part: list[bytes], passage: list[bytes]) -> float:
        """Share of a part's word sequences that occur in the passage."""
        size = min(self.settings.gram, len(part))
        if not size:
            return 1.0
        wanted = {tuple(part[i : i + size]) for i in range(len(part) - size + 1)}
        there = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)}
        return len(wanted & there) / len(wanted)

    def leaks(self, documents: list[list[bytes]]) -> Iterator[tuple[int, int, float, float, float]]:
        """Document number, item id, score and overlaps of every leaked item."""
        settings = self.settings
        codes = self._codes([w for words in documents for w in words])
        total = np.concatenate(([0.0], np.cumsum(self.bounds[codes])))
        grams = self._grams(codes)
        some = np.flatnonzero(grams >= 0)
        shared = np.zeros(len(codes) + 1, np.int64)
        shared[some[np.isin(grams[some], self.grams)] + 1] = 1
        shared = np.cumsum(shared)
        offset = 0
        for doc, words in enumerate(documents):
            starts = np.arange(0, max(1, len(words) - settings.passage_words + settings.step), settings.step)
            ends = np.minimum(starts + settings.passage_words, len(words))
            reach = total[offset + ends] - total[offset + starts]
            near_end = np.minimum(ends + self.longest, len(words))
            near_grams = shared[offset + near_end] - shared[offset + np.maximum(starts - self.longest, 0)]
            offset += len(words)
            best: dict[int, tuple[float, float, float]] = {}
            possible = (reach >= self.least - 1e-9) & (near_grams >= self.least_grams)
            for start, end in zip(starts[possible].tolist(), ends[possible].tolist(), strict=True):
                for item, score in self.search(set(words[start:end])):
                    question, answer = self.parts[item]
                    reach_out = len(question) + len(answer)
                    near = words[max(0, start - reach_out) : end + reach_out]
                    match = score, self.overlap(question, near), self.overlap(answer, near)
                    if min(match[1:]) >= settings.overlap:
                        best[item] = max(best.get(item, match), match)
            for item, match in sorted(best.items()):
                yield doc, self.ids[item], *match


def benchmark_leaks(docs: DataFrame, items: DataFrame, settings: LeakSettings | None = None) -> DataFrame:
    """Leaked items by document: the best score and the overlaps of question and answer.

    ``items`` has ``item_id`` and either ``question`` and ``answer`` or one ``text``.
    """
    limits = settings or LeakSettings()
    columns = ["question", "answer"] if {"question", "answer"} <= set(items.columns) else ["text"]
    items = items.select("item_id", *columns)
    shards = max(1, -(-items.count() // limits.shard_items))

    def read(shard: int) -> list[tuple[int, str, str]]:
        mine = items.where(F.pmod(F.xxhash64(*items.columns), F.lit(shards)) == shard).toPandas()
        parts = [split_item(t) for t in mine["text"]] if columns == ["text"] else zip(mine["question"], mine["answer"], strict=True)
        return [(i, *part) for i, part in zip(mine["item_id"], parts, strict=True)]

    counts = None
    if shards > 1:
        counts = WordCounts()
        for shard in range(shards):
            counts.add(plain_words(question) + plain_words(answer) for _, question, answer in read(shard))
    found = None
    for shard in range(shards):
        part = _search(docs, ItemIndex(read(shard), limits, counts))
        found = part if found is None else found.unionByName(part)
    return found


def _search(docs: DataFrame, index: ItemIndex) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in SCHEMA.split(", ")]
        for batch in batches:
            for begin, end in blocks(batch["text"].str.len().fillna(0).astype(int), 4_000_000):
                words = [plain_words(t) for t in batch["text"].iloc[begin:end]]
                rows = pd.DataFrame(shared.value.leaks(words), columns=names)
                rows["doc_id"] = batch["doc_id"].iloc[begin:end].to_numpy()[rows["doc_id"].to_numpy(int)]
                yield rows

    return map_documents(docs.select("doc_id", "text"), run, SCHEMA)


def without_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """The documents that hold no leaked item, with all their columns."""
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
