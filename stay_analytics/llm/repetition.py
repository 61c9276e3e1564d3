"""Quality rule on repetition inside a text, from a suffix array of its words.

Words are runs of anything but ASCII white space.  The words of many texts are
sorted in one suffix array; because each text numbers its words in a range of
its own, no match crosses texts.  The deepest longest-common-prefix interval
that holds a suffix gives the longest repeat starting there, and the union of
those repeats is the part of the text that maximal repeated passages cover.

Defined results for odd input: a null or empty text has no words, counts zero
and fails the base rule; repeated rows each get their own (equal) result;
further input columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from stay_analytics.llm.text import blocks, map_documents, segment_sum, utf8

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, covered_words long, longest_repeat long, base_failed boolean, kept boolean"
)


@dataclass(frozen=True)
class RepetitionRule:
    """Limits of the rule.

    Repeats of at least ``min_repeat`` words count as covering; a text is
    rejected when they cover more than ``max_covered`` of its words or when
    one repeat is longer than ``max_longest`` of them.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_repeat: int = 15
    max_covered: float = 0.35
    max_longest: float = 0.3
    block_words: int = 400_000


def suffix_array(tokens: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix order of an integer sequence, and the ranks by prefix length.

    ``ranks[k]`` orders the suffixes by their first ``2**k`` tokens.  Each
    doubling step sorts only suffixes that are still tied.
    """
    n = len(tokens)
    order = np.argsort(tokens, kind="stable")
    first = np.concatenate(([True], tokens[order[1:]] != tokens[order[:-1]]))[:n]
    ranks, step = [], 1
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    while True:
        ranks.append(rank)
        tied = ~first
        tied[:-1] |= ~first[1:]
        slots = np.flatnonzero(tied)
        if not len(slots):
            return order, ranks
        at = order[slots]
        after = at + step
        follow = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[at] * (n + 1) + follow
        by = np.argsort(key, kind="stable")
        at, key = at[by], key[by]
        order[slots] = at
        fresh = np.concatenate(([True], key[1:] != key[:-1]))
        first[slots] = fresh
        rank = rank.copy()
        rank[at] = np.maximum.accumulate(np.where(fresh, slots, 0))
        step *= 2


def longest_repeats(tokens: np.ndarray) -> np.ndarray:
    """For each position, the longest sequence starting there that also starts elsewhere."""
    n = len(tokens)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    order, ranks = suffix_array(tokens)
    pair = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]])
    left, right = order[pair], order[pair + 1]
    common = np.zeros(len(pair), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = left + common, right + common
        inside = np.maximum(a, b) < n
        same = inside & (ranks[level][np.minimum(a, n - 1)] == ranks[level][np.minimum(b, n - 1)])
        common += np.where(same, 1 << level, 0)
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def covered(longest: np.ndarray, at_least: int) -> np.ndarray:
    """Positions inside the union of the repeats of ``at_least`` tokens."""
    starts = np.flatnonzero(longest >= at_least)
    edge = np.zeros(len(longest) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + longest[starts], -1)
    return np.cumsum(edge[:-1]) > 0


def _line_repeats(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    seen: set[bytes] = set()
    repeats = 0
    for line in data.split(b"\n"):
        if line in seen:
            repeats += 1
        elif line.strip(SPACE):
            seen.add(line)
    return repeats


def measure(texts: list[bytes], rule: RepetitionRule) -> pd.DataFrame:
    """Word counts and repetition measures of some texts."""
    tokens: list[int] = []
    ends = []
    for text in texts:
        ids: dict[bytes, int] = {}
        base = len(tokens)
        tokens += [ids.setdefault(word, base + len(ids)) for word in text.split()]
        ends.append(len(tokens))
    stop = np.array(ends, np.int64)
    start = np.concatenate(([0], stop[:-1])).astype(np.int64)
    longest = longest_repeats(np.array(tokens, np.int64))
    longest_in = np.zeros(len(texts), np.int64)
    full = stop > start
    if full.any():
        longest_in[full] = np.maximum.reduceat(longest, start[full])
    bare = [text.translate(None, SPACE) for text in texts]
    return pd.DataFrame(
        {
            "n_words": stop - start,
            "word_chars": [len(b.decode("utf-8")) for b in bare],
            "n_symbols": [len(b) - len(b.translate(None, SYMBOLS)) for b in bare],
            "n_dup_lines": [_line_repeats(text) for text in texts],
            "n_repeat_words": segment_sum(covered(longest, 3), start, stop),
            "covered_words": segment_sum(covered(longest, rule.min_repeat), start, stop),
            "longest_repeat": longest_in,
        }
    )


def repetition_quality(docs: DataFrame, rule: RepetitionRule | None = None) -> DataFrame:
    """Repetition measures and verdict of every document; one row per input row."""
    limits = rule or RepetitionRule()

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [utf8(text) for text in batch["text"]]
            for begin, end in blocks((len(t) // 6 for t in texts), limits.block_words):
                out = measure(texts[begin:end], limits)
                out.insert(0, "doc_id", batch["doc_id"].iloc[begin:end].to_numpy())
                words = out["n_words"]
                out["base_failed"] = (words < limits.min_words) | (
                    100 * out["n_repeat_words"] > limits.max_repeat_percent * words
                )
                out["kept"] = (
                    ~out["base_failed"]
                    & (out["covered_words"] <= limits.max_covered * words)
                    & (out["longest_repeat"] <= limits.max_longest * words)
                )
                yield out

    return map_documents(docs.select("doc_id", "text"), judge, SCHEMA)
