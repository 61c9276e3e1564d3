"""Removes every byte of a passage that occurs earlier in the corpus.

A passage is a string of ``length`` bytes; it is a repeat when the same bytes
also start earlier, in a document with a smaller id or before it in the same one.

1. Each passage has an anchor: the short string in it with the least hash.
   Equal passages have equal anchors at the same place, and neighbours share
   theirs, so a document is a sequence of runs of passages with one anchor each.
2. Runs whose anchor occurs once are unique.  Of runs with the same bytes, all
   but the first are repeats as a whole.
3. Different runs with the same anchor may share some passages.  Their suffixes
   are sorted together, and neighbours in that order with a common prefix of
   ``length`` bytes are equal passages, of which the first stays.  Only the part
   of a run that another one shares is sorted, and equal parts once.
4. An anchor with more different runs than one task should sort, as at the edge of
   a passage that very many documents quote, has its passages compared one by one:
   the first of each is found by a pre-aggregated minimum over 128-bit hashes.

The suffix order is built in linear time by grouping: suffixes are grouped by
their Lyndon prefix from the greatest group down, where each group lengthens the
prefix of the suffixes it follows; then one pass over the groups in ascending
order puts every suffix in its place.

Defined results for odd input: a null or empty text has no bytes; a null id
comes before all others; rows with equal ids do not precede each other except
by the place in the text; repeated rows get equal results; further input columns
are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stay_analytics.llm.text import blocks, map_documents, utf8
from stay_analytics.sources.storage import ensure_checkpoint_dir

PIECE = 1 << 18  # positions scanned at once
BLOCK = 1 << 22  # bytes of text in one output frame
PLACE = np.uint64(2 * PIECE - 1)
MIXER = np.uint64(0x9E3779B97F4A7C15)
NO_ID = -(1 << 63)


@dataclass(frozen=True)
class PassageSettings:
    """``anchor`` (a multiple of 8) is the length of an anchor; ``tiles`` the suffix sorts per shuffle partition.

    ``sorted_runs`` is the greatest number of different runs of one anchor that are
    sorted together; it bounds the memory of a task and never changes the result.
    """

    length: int = 100
    anchor: int = 24
    tiles: int = 8
    sorted_runs: int = 10_000


def suffix_order(text: list[int]) -> list[int]:
    """Suffixes of a sequence of small integers in ascending order, in linear time."""
    size = len(text)
    members: list[list[int]] = []
    lower: list[int] = []  # next lower group
    upper: list[int] = []
    first = {symbol: number for number, symbol in enumerate(sorted(set(text)))}
    for number in range(len(first)):
        members.append([])
        lower.append(number - 1)
        upper.append(number + 1)
    group = [first[symbol] for symbol in text]
    for place, number in enumerate(group):
        members[number].append(place)
    done = [False] * len(members)
    smaller = [-1] * size  # previous suffix of a lower group
    top = current = len(first) - 1
    while current >= 0:
        done[current] = True
        mine = [place for place in members[current] if group[place] == current]
        mine.sort()
        members[current] = mine
        followed: dict[int, int] = {}
        for place in mine:
            before = place - 1
            while before >= 0 and done[group[before]]:
                before = smaller[before]
            smaller[place] = before
            if before >= 0:
                followed[before] = followed.get(before, 0) + 1
        # A suffix followed by this group more often has the greater prefix.
        by_count: dict[int, list[int]] = defaultdict(list)
        for before, count in followed.items():
            by_count[count].append(before)
        highest: dict[int, int] = {}
        for count in sorted(by_count):
            fresh: dict[int, int] = {}
            for before in by_count[count]:
                old = group[before]
                new = fresh.get(old)
                if new is None:
                    new = fresh[old] = len(members)
                    below = highest.get(old, old)
                    above = upper[below]
                    members.append([])
                    done.append(False)
                    lower.append(below)
                    upper.append(above)
                    upper[below] = new
                    lower[above] = new
                    highest[old] = new
                members[new].append(before)
                group[before] = new
        current = lower[current]
    free = [0] * len(members)
    at, current = size, top
    while current >= 0:
        at -= len(members[current])
        free[current] = at
        current = lower[current]
    order = [-1] * size
    placed = bytearray(size)
    for step in range(-1, size):
        before = (order[step] if step >= 0 else size) - 1
        while before >= 0 and not placed[before]:
            number = group[before]
            order[free[number]] = before
            free[number] += 1
            placed[before] = 1
            before = smaller[before]
    return order


def runs(data: bytes, settings: PassageSettings) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, anchor place, first and last passage start of every run."""
    found = []
    for base in range(0, max(0, len(data) - settings.length + 1), PIECE):
        size = min(len(data) - base, PIECE + settings.length - 1)
        eight = np.ndarray(size - 7, np.uint64, data, base, (1,))  # the eight bytes from each position on
        count = size - settings.anchor + 1
        code = np.zeros(count, np.uint64)
        for shift in range(0, settings.anchor, 8):
            code += eight[shift : shift + count]
            code *= MIXER
            code ^= code >> np.uint64(32)
        least = (code & ~PLACE) | np.arange(count, dtype=np.uint64)
        window, width = settings.length - settings.anchor + 1, 1
        while width * 2 <= window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if window > width:
            least = np.minimum(least[: width - window], least[window - width :])
        place = (least & PLACE).astype(np.int64)
        start = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        stop = np.append(start[1:], len(place)) - 1
        found.append((code[place[start]].view(np.int64), place[start] + base, start + base, stop + base))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _common(one: bytes, other: bytes) -> int:
    """Length of the common prefix."""
    size = min(len(one), len(other))
    differ = int.from_bytes(one[:size]) ^ int.from_bytes(other[:size])
    return size - (differ.bit_length() + 7) // 8


def shared_stretch(texts: list[bytes], anchors: list[int], length: int) -> list[tuple[int, int]]:
    """The part of each text, around its anchor, that another one may share.

    In sorted order the longest common prefix is one with a neighbour.
    """
    bounds = []
    for halves in ([t[:a][::-1] for t, a in zip(texts, anchors, strict=True)], [t[a:] for t, a in zip(texts, anchors, strict=True)]):
        order = sorted(range(len(halves)), key=halves.__getitem__)
        common = [_common(halves[a], halves[b]) for a, b in zip(order, order[1:], strict=False)]
        most = [0] * len(halves)
        for k, i in enumerate(order):
            most[i] = max(common[k - 1] if k else 0, common[k] if k < len(common) else 0)
        bounds.append(most)
    cut = [(a - left, a + right) for a, left, right in zip(anchors, *bounds, strict=True)]
    return [(b, e) if e - b >= length else (0, 0) for b, e in cut]


def later_passages(rows: pd.DataFrame, length: int) -> list[tuple[int, int, int]]:
    """Passages that an earlier row holds too: row number, first and last offset.

    ``rows`` has ``anchor``, ``run`` (bytes), ``at`` (the anchor's offset) and the
    order ``key``, ``start``.
    """
    texts, at = rows["run"].tolist(), rows["at"].tolist()
    places = list(zip(rows["key"].tolist(), rows["start"].tolist(), strict=True))
    later = []
    pieces: list[bytes] = []
    holders: list[list[tuple[int, int]]] = []  # row and offset of the first copies of each piece
    for members in rows.groupby("anchor", sort=False).indices.values():
        cuts = shared_stretch([texts[i] for i in members], [at[i] for i in members], length)
        copies: dict[bytes, list[tuple[tuple[int, int], int, int]]] = defaultdict(list)
        for i, (begin, end) in zip(members.tolist(), cuts, strict=True):
            if end > begin:
                copies[texts[i][begin:end]].append(((places[i][0], places[i][1] + begin), i, begin))
        for piece, found in copies.items():
            first = min(found)[0]
            later += [(i, begin, begin + len(piece) - length) for place, i, begin in found if place != first]
            if len(copies) > 1:
                pieces.append(piece)
                holders.append([(i, begin) for place, i, begin in found if place == first])
    symbols: list[int] = []
    for number, piece in enumerate(pieces):
        symbols += piece
        symbols.append(-1 - number)  # each piece ends in a symbol of its own
    order = np.array(suffix_order(symbols), np.int64)
    ends = np.cumsum([len(piece) + 1 for piece in pieces], dtype=np.int64)
    number = np.searchsorted(ends, order, side="right")
    offset = order - np.concatenate(([0], ends))[number]
    long_enough = ends[number] - 1 - order >= length if len(order) else np.zeros(0, bool)
    repeats, same, last = [], [], None

    def settle() -> None:
        if len(same) > 1:
            first = min(place for place, _, _ in same)
            repeats.extend((n, o) for place, n, o in same if place != first)

    for n, o in zip(number[long_enough].tolist(), offset[long_enough].tolist(), strict=True):
        passage = pieces[n][o : o + length]
        if passage != last:
            settle()
            same, last = [], passage
        i, begin = holders[n][0]
        same.append(((places[i][0], places[i][1] + begin + o), n, o))
    settle()
    repeats.sort()
    begin = 0
    for k, (n, o) in enumerate(repeats, 1):
        if k == len(repeats) or repeats[k] != (n, o + 1):
            later += [(i, at_piece + repeats[begin][1], at_piece + o) for i, at_piece in holders[n]]
            begin = k
    return later


def _ordered(docs: DataFrame) -> DataFrame:
    """Texts with a key that is never null and tells rows of one id apart."""
    of_text = F.hash("text")
    return docs.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("key"), of_text.alias("of_text"), "text")


def _run_table(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    """One row per run: ``key``, ``of_text``, ``start``, ``anchor`` and a hash of its bytes."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [utf8(text) for text in batch["text"]]
            for begin, end in blocks(map(len, texts), BLOCK):
                found = [runs(data, settings) for data in texts[begin:end]]
                content = [
                    xxhash.xxh3_64_intdigest(data[b:e])
                    for data, (_, _, start, stop) in zip(texts[begin:end], found, strict=True)
                    for b, e in zip(start.tolist(), (stop + settings.length).tolist(), strict=True)
                ]
                owner = np.repeat(np.arange(begin, end), [len(part[0]) for part in found])
                yield pd.DataFrame(
                    {
                        "key": batch["key"].to_numpy()[owner],
                        "of_text": batch["of_text"].to_numpy()[owner],
                        "start": np.concatenate([start for _, _, start, _ in found]),
                        "anchor": np.concatenate([anchor for anchor, _, _, _ in found]),
                        "content": np.array(content, np.uint64).view(np.int64),
                    }
                )

    return docs.mapInPandas(scan, "key long, of_text int, start int, anchor long, content long")


def _repeated_runs(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    """By document: starts of runs that are ``whole`` repeats, of those to ``compare`` and of those to ``split``."""
    # Dealt by anchor once, which serves both windows.
    table = _run_table(docs, settings).repartition("anchor")
    same_anchor, same_bytes = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    place = F.struct("key", "start")
    marked = (
        table.withColumn("whole", F.min(place).over(same_bytes) < place)
        .withColumn("different", F.count(F.when(~F.col("whole"), 1)).over(same_anchor))
        .where("whole or different > 1")
    )
    few = F.col("different") <= settings.sorted_runs
    return marked.groupBy("key", "of_text").agg(
        F.collect_list(F.when(F.col("whole"), F.col("start"))).alias("whole"),
        F.collect_list(F.when(~F.col("whole") & few, F.col("start"))).alias("compare"),
        F.collect_list(F.when(~F.col("whole") & ~few, F.col("start"))).alias("split"),
    )


def _split_passages(docs: DataFrame, split: DataFrame, settings: PassageSettings) -> DataFrame:
    """Passages of the runs to ``split`` that start earlier too: ``key``, ``of_text``, ``first`` and ``last``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, of_text, text, split in zip(*(batch[c] for c in ("key", "of_text", "text", "split")), strict=True):
                data = utf8(text)
                _, _, start, stop = runs(data, settings)
                pick = np.isin(start, split)
                bounds = zip(start[pick].tolist(), stop[pick].tolist(), strict=True)
                places = np.concatenate([np.arange(begin, end + 1) for begin, end in bounds])
                codes = b"".join(xxhash.xxh3_128_digest(data[at : at + settings.length]) for at in places.tolist())
                high, low = np.frombuffer(codes, np.int64).reshape(-1, 2).T
                yield pd.DataFrame({"key": key, "of_text": of_text, "start": places, "high": high, "low": low})

    wanted = docs.join(split, ["key", "of_text"])
    schema = "key long, of_text int, start int, high long, low long"
    passages = wanted.select(*docs.columns, "split").mapInPandas(cut, schema)
    place = F.struct("key", "start")
    # Grouped by one column, so that the join deals both sides anew, where adaptive execution may split a much quoted passage.
    found = passages.groupBy(F.struct("high", "low").alias("code")).agg(F.min(place).alias("earliest"), F.count("*").alias("n"))
    earliest = found.where("n > 1").select("code.high", "code.low", "earliest")
    later = passages.join(earliest, ["high", "low"]).where(F.col("earliest") < place)
    return later.select("key", "of_text", F.col("start").alias("first"), F.col("start").alias("last"))


def _compared_passages(docs: DataFrame, repeated: DataFrame, settings: PassageSettings) -> DataFrame:
    """By document: first and last starts of passages that a different run holds earlier."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [utf8(text) for text in batch["text"]]
            for begin, end in blocks(map(len, texts), BLOCK):
                rows = []
                for row in range(begin, end):
                    data = texts[row]
                    anchor, place, start, stop = runs(data, settings)
                    pick = np.isin(start, batch["compare"].iloc[row])
                    key, of_text = batch["key"].iloc[row], batch["of_text"].iloc[row]
                    picked = (start[pick], anchor[pick], (place - start)[pick], (stop + settings.length)[pick])
                    rows += [
                        (key, of_text, b, code, at, data[b:e])
                        for b, code, at, e in zip(*(part.tolist() for part in picked), strict=True)
                    ]
                yield pd.DataFrame(rows, columns=["key", "of_text", "start", "anchor", "at", "run"])

    def sort(tile: pd.DataFrame) -> pd.DataFrame:
        found = np.array(later_passages(tile, settings.length), np.int64).reshape(-1, 3)
        rows = tile[["key", "of_text", "start"]].iloc[found[:, 0]]
        first, last = rows["start"] + found[:, 1], rows["start"] + found[:, 2]
        return rows[["key", "of_text"]].assign(first=first, last=last)

    wanted = docs.join(repeated.where(F.size("compare") > 0).select("key", "of_text", "compare"), ["key", "of_text"])
    schema = "key long, of_text int, start int, anchor long, at int, run binary"
    tiles = settings.tiles * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # All columns are read, here and for split runs, so that all steps can share one shuffle of the texts.
    pieces = wanted.select(*docs.columns, "compare").mapInPandas(cut, schema)
    tiled = pieces.withColumn("tile", F.pmod(F.xxhash64("anchor"), F.lit(tiles)))
    found = tiled.groupBy("tile").applyInPandas(sort, "key long, of_text int, first int, last int")
    split = repeated.where(F.size("split") > 0).select("key", "of_text", "split")
    if not split.isEmpty():  # spares the empty steps
        found = found.unionByName(_split_passages(docs, split, settings))
    return found.groupBy("key", "of_text").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))


def kept_bytes(
    data: bytes, whole: np.ndarray, first: np.ndarray, last: np.ndarray, settings: PassageSettings
) -> tuple[bytes, int]:
    """What remains of a text, and the number of removed stretches.

    ``whole`` has the starts of runs to remove; ``first`` and ``last`` the outer
    starts of passages to remove.
    """
    edge = np.zeros(len(data) + 1, np.int64)
    if len(whole):
        _, _, start, stop = runs(data, settings)
        pick = np.isin(start, whole)
        first, last = np.append(first, start[pick]), np.append(last, stop[pick])
    np.add.at(edge, first.astype(np.int64), 1)
    np.add.at(edge, last.astype(np.int64) + settings.length, -1)
    gone = np.cumsum(edge[:-1]) > 0
    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), spans


def remove_repeated_passages(docs: DataFrame, settings: PassageSettings | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining bytes (``kept``) of every row."""
    limits = settings or PassageSettings()
    ensure_checkpoint_dir(docs.sparkSession)
    texts = _ordered(docs)
    repeated = _repeated_runs(texts, limits).checkpoint()
    passages = _compared_passages(texts, repeated, limits)
    marks = repeated.select("key", "of_text", "whole").join(passages, ["key", "of_text"], "left")

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, *marks in zip(batch["text"], batch["whole"], batch["first"], batch["last"], strict=True):
                data = utf8(text)
                whole, first, last = (np.zeros(0, np.int64) if part is None else part for part in marks)
                kept, spans = kept_bytes(data, whole, first, last, limits) if len(whole) + len(first) else (data, 0)
                rows.append((len(data), len(data) - len(kept), spans, kept))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return map_documents(texts.join(marks, ["key", "of_text"], "left"), clean, schema)
