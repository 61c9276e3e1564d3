"""Exact similarity join of documents on the Jaccard coefficient of word shingles.

Two documents link when their sets of shingles share at least ``percent`` of
their union.  The join loses no link:

1. Every set is put in one global order.  Two sets that are similar enough must
   share a shingle among the first ones of both (the more similar they have to
   be, the fewer).  The shingles with the smallest hashes come first, and among
   these the rare ones; all documents that have one of them count, so most sets
   begin with enough shingles of their own to need no comparison at all.  Each
   shingle that is left ties its documents to the smallest of them, and connected
   documents form a neighbourhood.  No pairs are formed here.  Passages that many
   texts quote can tie most of a corpus together, so neighbourhoods larger than a
   tile are divided again by all shingles of their documents.
2. The texts of a neighbourhood meet in tiles of bounded size; a large one is
   dealt over many tiles such that any two of its documents meet in one.
3. In a tile, sets are ordered by size and compared only with sets of a size
   that can still match.  Each set has a bitmap in which every shingle flips one
   bit: as many shingles differ, at least, as bits do, which bounds the overlap
   from above.  What remains is settled by intersecting the sorted sets.  For
   components, pairs that are already connected need no comparison;
   :func:`similar_pairs` compares them too and returns every link.

Defined results for odd input: a null or empty text has no shingle and links
with nothing; a text shorter than a shingle is one shingle; repeated ids are one
node with the links of all their rows; a null id links with nothing and is in no
component; further input columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stay_analytics.llm.text import blocks, map_documents, utf8
from stay_analytics.operators.stays import connected_components
from stay_analytics.sources.storage import ensure_checkpoint_dir

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
OWNERS = 1 << 16  # documents whose first shingles are packed together
BROADCAST_IDS = 1_000_000  # ids that are sent to every task rather than joined by a shuffle of the texts
HASH_BYTES = 6  # of a packed shingle; equal ones of different shingles only cost time
MULTIPLIER, MIXER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class JoinSettings:
    """``slice`` is the share of all hash values that comes first in the order; it
    should be somewhat above ``1 - percent / 100`` and sets the speed, never the result."""

    words: int = 5
    percent: int = 75
    bits: int = 1024
    tile_chars: int = 6_000_000
    part_chars: int = 8_000_000
    block_words: int = 300_000
    slice: float = 0.32


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = code = xxhash.xxh3_64_intdigest(word)
        return code


def shingle_sets(texts: pd.Series, settings: JoinSettings, memory: _WordHashes) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    data = [utf8(text) for text in texts]
    for begin, end in blocks((len(d) // 6 for d in data), settings.block_words):
        words = [d.translate(LOWER).split() for d in data[begin:end]]
        codes = np.array([code for text in words for code in map(memory.__getitem__, text)], np.uint64)
        size = max(0, len(codes) - settings.words + 1)
        joined = np.zeros(size, np.uint64)
        for k in range(settings.words):
            joined = joined * MULTIPLIER + codes[k : k + size]
            joined ^= joined >> np.uint64(29)
        joined = joined * MIXER
        joined ^= joined >> np.uint64(32)
        at = 0
        for text in words:
            if len(text) >= settings.words:
                found = np.sort(joined[at : at + len(text) - settings.words + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif text:
                yield np.array([xxhash.xxh3_64_intdigest(b" ".join(text))], np.uint64)
            else:
                yield np.zeros(0, np.uint64)
            at += len(text)


def first_shingles(docs: DataFrame, settings: JoinSettings, total: int | None = None) -> DataFrame:
    """What :func:`neighbourhoods` needs to know of the texts, in two kinds of rows.

    One row for each input row has ``doc_id``, ``n_shingles``, the length ``chars``,
    a number ``row`` and ``spare``.  Its first shingles are all those below the hash
    limit; where these are fewer than a similar set must share one of, the next ones
    follow.  ``spare`` is how many there are beyond that number.

    The first shingles themselves are dealt over parts by their hash and packed: a row
    with a ``part`` has many of them in ``shingles`` and, in ``owners``, how far the
    number of each one's document lies above ``row``.  ``total`` is the length of all
    texts, where it is known.
    """
    limit = np.uint64(min(int(settings.slice * 2**64), 2**64 - 1))
    if total is None:
        total = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + total // settings.part_chars

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory = _WordHashes()
        for whole in batches:
            for begin in range(0, len(whole), OWNERS):
                batch = whole.iloc[begin : begin + OWNERS]
                out = batch[["row", "doc_id", "chars"]].copy()
                counts, firsts = [], []
                for found in shingle_sets(batch["text"], settings, memory):
                    needed = len(found) + (len(found) > 0) + (-len(found) * settings.percent) // 100
                    taken = max(needed, int(np.searchsorted(found, limit)))
                    counts.append((len(found), taken - needed))
                    firsts.append(found[:taken])
                out[["n_shingles", "spare"]] = np.array(counts, np.int64)
                yield out.assign(part=None, owners=None, shingles=None)
                known = batch["doc_id"].notna().to_numpy()
                yield _packed([f if k else f[:0] for f, k in zip(firsts, known, strict=True)], int(batch["row"].iloc[0]), parts)

    schema = "row long, doc_id long, chars long, n_shingles long, spare long, part long, owners binary, shingles binary"
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", _chars().alias("chars"))
    return map_documents(numbered, run, schema)


def _chars() -> Column:
    return F.coalesce(F.length("text"), F.lit(0)).cast("long")


def _packed(firsts: list[np.ndarray], row: int, parts: int) -> pd.DataFrame:
    """First shingles of consecutive documents from number ``row`` on, by part."""
    shingles = np.concatenate(firsts)
    owners = np.repeat(np.arange(len(firsts), dtype=np.uint16), [len(f) for f in firsts])
    part = (shingles % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    owners, part = owners[order], part[order]
    kept = shingles[order].view(np.uint8).reshape(len(order), 8)[:, 8 - HASH_BYTES :]
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    ends = np.append(starts, len(part))[1:]
    rows = [(row, part[a], owners[a:b].tobytes(), kept[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
    out = pd.DataFrame(rows, columns=["row", "part", "owners", "shingles"])
    return out.assign(doc_id=None, chars=None, n_shingles=None, spare=None)


def _shared_shingles(packed: pd.DataFrame) -> pd.DataFrame:
    """``row`` of each document in a part with each ``shingle`` that ``n`` of them have, more than one."""
    rows = np.concatenate([
        row + np.frombuffer(owners, np.uint16).astype(np.int64)
        for row, owners in zip(packed["row"], packed["owners"], strict=True)
    ])
    kept = np.frombuffer(b"".join(packed["shingles"]), np.uint8).reshape(-1, HASH_BYTES)
    shingles = np.zeros((len(kept), 8), np.uint8)
    shingles[:, :HASH_BYTES] = kept
    _, place, n = np.unique(shingles.view(np.int64).ravel(), return_inverse=True, return_counts=True)
    shared = n[place] > 1
    return pd.DataFrame({"row": rows[shared], "shingle": shingles.view(np.int64).ravel()[shared], "n": n[place][shared]})


def documents_of(firsts: DataFrame) -> DataFrame:
    """The rows of :func:`first_shingles` that stand for input rows."""
    return firsts.where("part IS NULL")


def neighbourhoods(firsts: DataFrame) -> DataFrame:
    """``doc_id`` and ``near``: documents that may be similar to others, by neighbourhood.

    ``firsts`` comes from :func:`first_shingles`.  Of its shared shingles a
    document needs only the rarest, as many as its own ones leave to be checked.
    """
    packed = firsts.where("part IS NOT NULL").select("part", "row", "owners", "shingles")
    shared = packed.groupBy("part").applyInPandas(_shared_shingles, "row long, shingle long, n long")
    mine = Window.partitionBy("row")
    checked = (
        shared.join(documents_of(firsts).select("row", "doc_id", "spare"), "row")
        .withColumn("place", F.row_number().over(mine.orderBy("n", "shingle")))
        .withColumn("shared", F.count("*").over(mine))
        .where("place <= shared - spare")
        .select("doc_id", "shingle")
        .checkpoint()
    )
    leaders = checked.groupBy("shingle").agg(F.min("doc_id").alias("leader"))
    spokes = checked.join(leaders, "shingle").select(F.col("doc_id").alias("src"), F.col("leader").alias("dst"))
    near = connected_components(spokes.where("src != dst").distinct())
    return near.select(F.col("node").alias("doc_id"), F.col("component").alias("near")).checkpoint()


def bitmap(found: np.ndarray, bits: int) -> np.ndarray:
    """Bits flipped once by every shingle."""
    odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Exact test on two sorted sets."""
    shared = len(one) + len(other) - len(np.union1d(one, other))
    return 100 * shared >= percent * (len(one) + len(other) - shared)


def spanning_links(sets: list[np.ndarray], settings: JoinSettings, every: bool = False) -> list[tuple[int, int]]:
    """Links that connect the same sets as all links between them do, or with ``every`` all links."""
    order = [i for i in sorted(range(len(sets)), key=lambda i: len(sets[i])) if len(sets[i])]
    if len(order) < 2:
        return []
    size = np.array([len(sets[i]) for i in order])
    maps = np.stack([bitmap(sets[i], settings.bits) for i in order])
    group = np.arange(len(order))
    links = []
    for at in range(1, len(order)):
        first = int(np.searchsorted(size, -(-int(size[at]) * settings.percent // 100)))
        near = np.arange(min(first, at), at)
        differ = np.bitwise_count(maps[near] ^ maps[at]).sum(1, dtype=np.int64)
        both = size[near] + size[at]
        most = (both - differ) // 2  # of shared shingles
        near = near[100 * most >= settings.percent * (both - most)]
        while len(near):
            other = int(near[0])
            if similar(sets[order[other]], sets[order[at]], settings.percent):
                links.append((order[other], order[at]))
                if not every:
                    group[group == group[at]] = group[other]
                    near = near[group[near] != group[at]]
                    continue
            near = near[1:]
    return links


def _sizes(firsts: DataFrame, near: DataFrame) -> DataFrame:
    """Length of all texts of each neighbourhood and the number of its documents."""
    lengths = documents_of(firsts).select("doc_id", "chars").join(near, "doc_id")
    return lengths.groupBy("near").agg(F.sum("chars").alias("chars"), F.count("*").alias("documents")).checkpoint()


def divided(docs: DataFrame, near: DataFrame, sizes: DataFrame, settings: JoinSettings) -> DataFrame | None:
    """``near`` with the neighbourhoods larger than a tile divided; nothing if there are none.

    The first shingles cannot tell a text that quotes a common passage from a near
    duplicate.  All of them can: a document stays only if so many of its shingles
    occur elsewhere that a similar one may exist, and is tied to others by the rarest.
    """
    large = F.col("chars") > settings.tile_chars
    total, documents = sizes.where(large).agg(F.sum("chars"), F.sum("documents")).first()
    if not total:
        return None
    placed = near.join(sizes, "near")
    ids = placed.where(large).select("doc_id").checkpoint()
    members = docs.select("doc_id", "text").join(F.broadcast(ids) if documents <= BROADCAST_IDS else ids, "doc_id")
    whole = replace(settings, slice=1.0, part_chars=max(1, int(settings.part_chars * settings.slice)))
    parts = neighbourhoods(first_shingles(members, whole, total).checkpoint())
    return placed.where(~large).select("doc_id", "near").unionByName(parts).checkpoint()


def _tiles(docs: DataFrame, firsts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Texts with the tiles they belong to: ``tile``, ``row``, ``column``."""
    near = neighbourhoods(firsts)
    sizes = _sizes(firsts, near)
    smaller = divided(docs, near, sizes, settings)
    if smaller is not None:
        near, sizes = smaller, _sizes(firsts, smaller)
    total = sizes.agg(F.sum("chars")).first()[0] or 0
    shared_tiles = max(1, total // settings.tile_chars)
    deals = F.ceil(F.col("chars") / settings.tile_chars).cast("int")
    placed = near.join(sizes.select("near", deals.alias("deals")), "near")
    own = F.pmod(F.xxhash64("doc_id"), F.col("deals")).cast("int")
    others = F.sequence(F.lit(0), F.col("deals") - 1)
    pairs = F.transform(others, lambda k: F.struct(F.least(k, own).alias("row"), F.greatest(k, own).alias("column")))
    alone = F.array(F.struct(F.lit(-1).alias("row"), F.lit(-1).alias("column")))
    tile = F.when(F.col("deals") > 1, F.col("near")).otherwise(F.pmod(F.xxhash64("near"), F.lit(shared_tiles)))
    members = docs.select("doc_id", "text").join(placed, "doc_id")
    return members.select(
        "doc_id", "text", "near", tile.alias("tile"), F.inline(F.when(F.col("deals") > 1, pairs).otherwise(alone))
    )


def similarity_links(docs: DataFrame, firsts: DataFrame, settings: JoinSettings, every: bool = False) -> DataFrame:
    """Links (``src``, ``dst``) whose components are those of all similar pairs.

    With ``every`` these are all similar pairs, some of them repeated.
    """

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        found = list(shingle_sets(tile["text"], settings, _WordHashes()))
        ids = tile["doc_id"].to_numpy()
        links = []
        for at in tile.groupby("near", sort=False).indices.values():
            links += [(ids[at[a]], ids[at[b]]) for a, b in spanning_links([found[i] for i in at], settings, every)]
        return pd.DataFrame(links, columns=["src", "dst"], dtype=np.int64)

    tiles = _tiles(docs, firsts, settings)
    return tiles.groupBy("tile", "row", "column").applyInPandas(compare, "src long, dst long")


def similar_pairs(docs: DataFrame, settings: JoinSettings | None = None) -> DataFrame:
    """All links between different texts: ``src`` and ``dst``, the smaller id first, each pair once.

    Equal texts are represented by the smallest of their ids; no id links with
    itself.  The number of links can grow with the square of a group of near
    duplicates.
    """
    limits = settings or JoinSettings()
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.where(F.col("doc_id").isNotNull()).groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    firsts = first_shingles(texts, limits).checkpoint()
    links = similarity_links(texts, firsts, limits, every=True)
    return links.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).where("src != dst").distinct()


def near_duplicate_components(docs: DataFrame, settings: JoinSettings | None = None) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every input row."""
    limits = settings or JoinSettings()
    ensure_checkpoint_dir(docs.sparkSession)
    firsts = first_shingles(docs, limits).checkpoint()
    components = connected_components(similarity_links(docs, firsts, limits))
    labels = components.select(F.col("node").alias("doc_id"), "component")
    return documents_of(firsts).join(labels, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def one_of_each_component(docs: DataFrame, settings: JoinSettings | None = None) -> DataFrame:
    """The documents without near duplicates: of each component the one with the smallest id stays."""
    limits = settings or JoinSettings()
    ensure_checkpoint_dir(docs.sparkSession)
    firsts = first_shingles(docs, limits).checkpoint()
    components = connected_components(similarity_links(docs, firsts, limits))
    later = components.where("node != component").select(F.col("node").alias("doc_id"))
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)
