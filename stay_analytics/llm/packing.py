"""Token ids packed into rows of fixed length.

Texts become token ids, each closed by an end token.  A text longer than a row
is split into pieces without loss.  Pieces are placed in decreasing order of
length, each in the row with the least room that still holds it; a segment tree
over the room left finds that row.  Each task packs its own texts in groups of
about ``group_tokens``, so memory is bounded and no token is shuffled.

A result row holds the ids as little-endian integers of ``ID_BYTES`` bytes,
padded with the end token; the cumulative lengths of its segments; the offsets
at which position numbers restart from 0; and for each segment the document and
the place in it, from which every text can be put together again.

Defined results for odd input: a null or empty text is a lone end token; repeated
rows are packed each; ties in length keep the input order; further input columns
are ignored.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame

from stay_analytics.llm.text import map_documents

ID_BYTES = 4
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space, as the split pattern knows it, in runs that are encoded apart.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")
SCHEMA = (
    "input_ids binary, n_tokens int, cu_seqlens array<int>, position_resets array<int>, "
    "doc_ids array<long>, doc_offsets array<long>"
)


@dataclass(frozen=True)
class PackingSettings:
    row_tokens: int = 2048
    group_tokens: int = 2_000_000


class RoomTree:
    """Open rows by the room left in them, with search for the least room that suffices."""

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(largest + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        node = self.leaves + room
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the room and number of the fullest row that holds ``size``."""
        node = self.leaves + size
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.filled[node] = 0
            while node > 1 and not self.filled[node ^ 1]:
                node >>= 1
                self.filled[node] = 0
        return room, row


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Rows of item numbers, each of at most ``capacity`` in total; no item may exceed it."""
    tree = RoomTree(capacity)
    rows: list[list[int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = tree.take(sizes[item])
        if found is None:
            found = capacity, len(rows)
            rows.append([])
        room, row = found
        rows[row].append(item)
        if room > sizes[item]:
            tree.add(room - sizes[item], row)
    return rows


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode(coder: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text.

    The split pattern would overflow the stack on white space of a million
    characters.  It makes one piece of such a run, without its last character if
    more text follows, so that piece is encoded by itself.
    """
    ids: list[int] = []
    at = 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += coder.encode_ordinary(text[at : run.start()])
        ids += coder._encode_single_piece(text[run.start() : end])
        at = end
    return ids + coder.encode_ordinary(text[at:])


def pack(texts: list[np.ndarray], doc_ids: list, end: int, row_tokens: int) -> pd.DataFrame:
    """Packed rows of token sequences."""
    pieces = [(d, at, min(row_tokens, len(t) - at)) for d, t in enumerate(texts) for at in range(0, len(t), row_tokens)]
    rows = []
    for items in best_fit_decreasing([size for _, _, size in pieces], row_tokens):
        parts = [pieces[i] for i in items]
        ids = np.full(row_tokens, end, f"<u{ID_BYTES}")
        cuts = np.cumsum([0] + [size for _, _, size in parts]).tolist()
        for (doc, at, size), start in zip(parts, cuts, strict=False):
            ids[start : start + size] = texts[doc][at : at + size]
        rows.append(
            (ids.tobytes(), cuts[-1], cuts, cuts[:-1], [doc_ids[d] for d, _, _ in parts], [at for _, at, _ in parts])
        )
    return pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])


def pack_documents(docs: DataFrame, ranks_path: str, settings: PackingSettings | None = None) -> DataFrame:
    """Token rows of all documents; ``ranks_path`` is a ``.tiktoken`` file that the caller can read."""
    limits = settings or PackingSettings()
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks = shared.value
        end = max(ranks.values()) + 1
        coder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        texts: list[np.ndarray] = []
        ids: list = []
        total = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                texts.append(np.array([*encode(coder, text or ""), end], np.uint32))
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                total += len(texts[-1])
                if total >= limits.group_tokens:
                    yield pack(texts, ids, end, limits.row_tokens)
                    texts, ids, total = [], [], 0
        if texts:
            yield pack(texts, ids, end, limits.row_tokens)

    return map_documents(docs.select("doc_id", "text"), run, SCHEMA)


def unpack(packed: pd.DataFrame) -> dict[int | None, list[tuple[int, np.ndarray]]]:
    """Pieces of each document, in order: the offset in the document and the ids."""
    pieces: dict = {}
    for row in packed.itertuples():
        ids = np.frombuffer(row.input_ids, f"<u{ID_BYTES}")
        for k, doc in enumerate(row.doc_ids):
            part = ids[row.cu_seqlens[k] : row.cu_seqlens[k + 1]]
            pieces.setdefault(doc, []).append((row.doc_offsets[k], part))
    return {doc: sorted(found, key=lambda p: p[0]) for doc, found in pieces.items()}
