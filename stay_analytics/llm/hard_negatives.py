"""Hard negatives for contrastive training: near misses of other labels.

For every anchor, the best rows of its own label are its positives, and for each
positive the best rows of other labels whose score is close to the positive's, but
not above it, are its hard negatives.  Scores are exact inner products of integer
vectors.

The rows are written once, ordered along a Hilbert curve through the vector space,
so that neighbours share a block.  Each block has a zone map: the least and greatest
value of every dimension.  Interval arithmetic over a zone map bounds the scores that
an anchor can reach in the block; only blocks that can reach one of the anchor's
windows are read for it.  The first window opens at the score of the last positive
that the anchor finds in its own block.  Vectors without any neighbourhoods have wide
zone maps; then most blocks are read, and the result is the same.

Anchors and blocks meet in groups of bounded size, which give back only the best rows
of each window.

Defined results for odd input: rows with a null id or label, a null vector or a
component that is null or not finite take no part; rows with one id count as one, the
one with the smallest label and vector; shorter vectors are filled up with zeros;
components beyond what keeps scores in 64 bits are cut to that; ties go to the smaller
id; further columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stay_analytics.sources.storage import new_run_dir


@dataclass(frozen=True)
class MiningSettings:
    """``low`` and ``high`` are per cent of the positive's score between which negatives lie.

    ``scale`` turns components into integers.  The block and group sizes bound the
    memory of a task and never change the result.
    """

    positives: int = 5
    negatives: int = 5
    low: int = 80
    high: int = 100
    scale: int = 256
    block_rows: int = 4096
    group_anchors: int = 8192
    page_blocks: int = 256
    page_anchors: int = 1024


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Places of grid cells on a Hilbert curve, as byte strings in curve order.

    Follows Skilling (2004): undo the rotations and reflections of each level from
    the top, then Gray-code across dimensions.
    """
    axes = cells.astype(np.int64).T.copy()
    for level in reversed(range(1, bits)):
        below = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:], strict=False):
        axis ^= before
    flips = np.zeros_like(axes[0])
    for level in range(1, bits):
        flips ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= flips
    by_level = np.stack([(axes >> level) & 1 for level in reversed(range(bits))])
    packed = np.packbits(by_level.reshape(-1, cells.shape[0]).T.astype(np.uint8), axis=1)
    return [row.tobytes() for row in packed]


def _matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.int32).reshape(-1, dims)


def scores(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point only where every sum fits its 53 bits."""
    greatest = [int(np.abs(m.astype(np.int64)).max(initial=0)) for m in (one, other)]
    exact = math.prod(greatest) * one.shape[1] < 2**53
    kind = np.float64 if exact else np.int64
    return (one.astype(kind) @ other.astype(kind).T).astype(np.int64)


def best(found: np.ndarray, allowed: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the ``most`` greatest allowed scores of each row; ties go to smaller ids."""
    least = np.iinfo(np.int64).min
    ranked = np.where(allowed, found, least)
    if ranked.shape[1] > most:
        last = np.partition(ranked, ranked.shape[1] - most, axis=1)[:, -most]
        allowed = allowed & (found >= last[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -found[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < most], column[place < most]


def _whole_rows(vectors: DataFrame, vector: str, label: str, anchors: Column) -> DataFrame:
    """Usable rows, one for each id: ``id``, ``label``, ``vector`` and ``anchor``."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col(label).isNotNull() & finite)
    row = F.struct(F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"), anchors.alias("anchor"))
    return whole.groupBy(F.col("vec_id").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*")


def _write_blocks(rows: DataFrame, path: str, dims: int, reach: float, settings: MiningSettings) -> None:
    """Write the rows in curve order with their ``block``; its first row carries the zone map.

    An anchor also gets ``floor``, the score of the last of its positives in the block.
    """
    limit = min(2**31 - 1, math.isqrt(2**55 // dims))
    bits = 4

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.zeros((len(batch), dims))
            for at, vector in enumerate(batch["vector"]):
                values[at, : len(vector)] = vector
            cells = np.clip((values / reach + 1) * 2 ** (bits - 1), 0, 2**bits - 1)
            whole = np.clip(np.floor(values * settings.scale), -limit, limit).astype(np.int32)
            batch["vector"] = [row.tobytes() for row in whole]
            batch["place"] = hilbert_keys(cells, bits)
            yield batch

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, len(batch), settings.block_rows):
                block = batch.iloc[at : at + settings.block_rows].reset_index(drop=True)
                matrix, label, ids = _matrix(block["vector"], dims), block["label"].to_numpy(), block["id"].to_numpy()
                block["block"] = number = number + 1
                block["zone"] = None
                block.at[0, "zone"] = np.stack([matrix.min(0), matrix.max(0)]).tobytes()
                own = np.flatnonzero(block["anchor"].to_numpy())
                found = scores(matrix[own], matrix)
                same = (label[own, None] == label) & (ids[own, None] != ids)
                row, column = best(found, same, ids, settings.positives)
                full = np.flatnonzero(np.bincount(row, minlength=len(own)) == settings.positives)
                floor = np.full(len(block), np.iinfo(np.int64).min)
                if len(full):
                    floor[own[full]] = pd.Series(found[row, column]).groupby(row).min()[full]
                block["floor"] = floor
                yield block.drop(columns="place")

    placed = rows.mapInPandas(place, "id long, label long, vector binary, anchor boolean, place binary")
    ordered = placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    schema = "id long, label long, vector binary, anchor boolean, block long, zone binary, floor long"
    ordered.mapInPandas(cut, schema).write.parquet(path)


def _reachable(anchors: DataFrame, blocks: DataFrame, dims: int, settings: MiningSettings) -> DataFrame:
    """Each anchor row once for every ``block`` whose scores can lie in one of its windows.

    An anchor has parallel arrays ``lows`` and ``highs``.
    """
    zones = blocks.where(F.col("zone").isNotNull()).select("block", "zone")
    pages = -(-zones.count() // settings.page_blocks) or 1
    groups = -(-anchors.count() // settings.page_anchors) or 1

    def bound(anchor: pd.DataFrame, zone: pd.DataFrame) -> pd.DataFrame:
        if anchor.empty or zone.empty:
            return pd.DataFrame(columns=[*columns, "block"])
        each = _matrix(anchor["vector"], dims)
        ends = _matrix(zone["zone"], 2 * dims)
        least, greatest = ends[:, :dims], ends[:, dims:]
        up, down = np.maximum(each, 0), np.minimum(each, 0)
        top = scores(up, greatest) + scores(down, least)
        bottom = scores(up, least) + scores(down, greatest)
        lows, highs = np.stack(anchor["lows"]), np.stack(anchor["highs"])
        reached = np.zeros(top.shape, bool)
        for low, high in zip(lows.T, highs.T, strict=True):
            reached |= (low <= high)[:, None] & (top >= low[:, None]) & (bottom <= high[:, None])
        at, block = np.nonzero(reached)
        return anchor[columns].iloc[at].assign(block=zone["block"].to_numpy()[block])

    columns = ["id", "label", "vector", "lows", "highs"]
    copied = anchors.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1))))
    copied = copied.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)))
    paged = zones.withColumn("page", F.pmod(F.xxhash64("block"), F.lit(pages)).cast("int"))
    paged = paged.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    return copied.groupBy("page", "part").cogroup(paged.groupBy("page", "part")).applyInPandas(
        bound, "id long, label long, vector binary, lows array<long>, highs array<long>, block long"
    )


def _in_windows(anchors: DataFrame, blocks: DataFrame, dims: int, same: bool, most: int, settings: MiningSettings) -> DataFrame:
    """The best rows in each window of each anchor: ``id``, ``slot``, ``other``, ``score`` and ``rank``.

    ``same`` looks for rows of the anchor's label, otherwise for those of other labels.
    """
    groups = -(-anchors.count() // settings.group_anchors) or 1
    group = F.pmod(F.xxhash64("id"), F.lit(groups))
    wanted = _reachable(anchors, blocks, dims, settings).withColumn("part", group)
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))
    rows = blocks.select("block", "id", "label", "vector").withColumn("part", parts)

    def read(anchor: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        ids, label = block["id"].to_numpy(), block["label"].to_numpy()
        for at in range(0, len(anchor), 512):
            some = anchor.iloc[at : at + 512]
            own = some["id"].to_numpy()
            found = scores(_matrix(some["vector"], dims), _matrix(block["vector"], dims))
            fit = (some["label"].to_numpy()[:, None] == label) == same
            fit &= own[:, None] != ids
            for slot, (low, high) in enumerate(zip(np.stack(some["lows"]).T, np.stack(some["highs"]).T, strict=True)):
                row, column = best(found, fit & (found >= low[:, None]) & (found <= high[:, None]), ids, most)
                out.append(pd.DataFrame({"id": own[row], "slot": slot, "other": ids[column], "score": found[row, column]}))
        return pd.concat(out) if out else pd.DataFrame(columns=["id", "slot", "other", "score"])

    found = wanted.groupBy("block", "part").cogroup(rows.groupBy("block", "part")).applyInPandas(
        read, "id long, slot int, other long, score long"
    )
    order = Window.partitionBy("id", "slot").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _window(score: Column, settings: MiningSettings) -> tuple[Column, Column]:
    """Least and greatest score of a positive's negatives; an empty window for a missing positive."""
    least, greatest = score * settings.low, score * settings.high
    least, greatest = least + F.pmod(-least, F.lit(100)), greatest - F.pmod(greatest, F.lit(100))
    whole = [F.call_function("div", c, F.lit(100)) for c in (least, greatest)]
    return F.coalesce(whole[0], F.lit(1)), F.coalesce(whole[1], F.lit(0))


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    vector: str = "embedding",
    label: str = "label",
    settings: MiningSettings | None = None,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id``, a vector and a label; ``anchors`` is true for the rows
    that want negatives.  An anchor without positives, or a positive without a
    negative in its window, gives no row.
    """
    limits = settings or MiningSettings()
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "negatives")
    rows = _whole_rows(vectors, vector, label, F.coalesce(anchors, F.lit(False)))
    furthest = F.array_max(F.transform("vector", F.abs))
    dims, reach = rows.agg(F.max(F.size("vector")), F.max(furthest)).first()
    dims, reach = max(dims or 0, 1), reach or 1.0
    _write_blocks(rows, f"{folder}/blocks", dims, reach, limits)
    blocks = spark.read.parquet(f"{folder}/blocks")

    unbounded = F.lit(np.iinfo(np.int64).max)
    first = blocks.where("anchor").select("id", "label", "vector", F.array("floor").alias("lows"), F.array(unbounded).alias("highs"))
    _in_windows(first, blocks, dims, True, limits.positives, limits).write.parquet(f"{folder}/positives")
    positives = spark.read.parquet(f"{folder}/positives")

    chosen = positives.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", "other", "score"))).alias("chosen"))
    second = blocks.where("anchor").select("id", "label", "vector").join(chosen, "id")
    windows = [_window(F.get("chosen.score", F.lit(slot)), limits) for slot in range(limits.positives)]
    low, high = zip(*windows, strict=True)
    second = second.select("id", "label", "vector", F.array(*low).alias("lows"), F.array(*high).alias("highs"))
    negatives = _in_windows(second, blocks, dims, False, limits.negatives, limits)
    named = positives.select(
        "id", (F.col("rank") - 1).alias("slot"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return negatives.join(named, ["id", "slot"]).select(
        F.col("id").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("other").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
