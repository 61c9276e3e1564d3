"""How far the sources of each language differ in the words they use.

Every task folds whole documents into stripes held in memory: for each language
and term the number of documents with it and its occurrences by source.  A full
table of stripes is written out and begun anew; the shuffle adds up stripes of
the same term.  A merged stripe has all that its term adds to any divergence, so
each is read once more, with the totals of its language, and gives its share.

A group is a language and a source.  Counts are smoothed, so a term that a source
never uses still has a small share there, and shares are whole parts of 10^9; all
arithmetic is exact.  The result has two parts:

``pair``
    for each other source of the language, the sum of absolute differences
    between the two sources' shares;
``term``
    the terms that a source uses more than its language does, by how much more.

Defined results for odd input: a null text, language or source counts as empty;
a text without a term still makes its group occur; repeated rows and ids count as
often as they occur; further columns are ignored; an empty table gives no row.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stay_analytics.sources.storage import new_run_dir

#: Of a text's UTF-8 bytes, letters and all beyond ASCII make up terms, A-Z in lower case.
TERM_BYTES = bytes(b if chr(b).isalpha() and b < 128 or b > 127 else 32 for b in range(256)).lower()
#: Pieces of a text that end between two terms, so that a very long text is not held as words at once.
PIECES = re.compile(rb"[^\0]{1,1000000}[^ ]*")


@dataclass(frozen=True)
class DivergenceSettings:
    """``documents`` is how many documents of a language must have a term; ``smoothing`` is
    added to every count; ``terms`` is how many of its terms are listed for a source.

    ``held_terms`` and ``held_chars`` say when a task writes out its stripes; they
    never change the result.
    """

    documents: int = 30
    smoothing: int = 5
    terms: int = 50
    held_terms: int = 400_000
    held_chars: int = 100_000_000


class Stripes:
    """Term counts of some documents: by language and source, each with document frequencies."""

    def __init__(self) -> None:
        self.counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
        self.documents: dict[tuple[str, str], Counter] = defaultdict(Counter)
        self.terms = self.chars = 0

    def add(self, lang: str, source: str, text: bytes) -> None:
        seen: set[bytes] = set()
        here = self.counts[lang, source]
        before = len(here)
        for piece in PIECES.findall(text.translate(TERM_BYTES)):
            words = piece.split()
            here.update(words)
            seen.update(words)
        self.documents[lang, source].update(seen)
        self.terms += len(here) - before
        self.chars += len(text)

    def written(self) -> Iterator[pa.RecordBatch]:
        """Each source's part of every stripe; a null term says that the source occurs."""
        for (lang, source), counts in self.counts.items():
            documents = self.documents[lang, source]
            terms = pa.array([None, *counts], pa.binary()).cast(pa.string())
            columns = {
                "lang": pa.repeat(lang, len(terms)),
                "term": terms,
                "source": pa.repeat(source, len(terms)),
                "documents": pa.array([0, *map(documents.__getitem__, counts)], pa.int64()),
                "n": pa.array([0, *counts.values()], pa.int64()),
            }
            yield from pa.table(columns).to_batches(50_000)


def merged_stripes(docs: DataFrame, settings: DivergenceSettings) -> DataFrame:
    """One stripe for each term of a language: ``lang``, ``term``, ``documents`` and the array ``stripe``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes = Stripes()
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts, strict=True):
                stripes.add(lang, source, text)
                if stripes.chars > settings.held_chars or stripes.terms > settings.held_terms:
                    yield from stripes.written()
                    stripes = Stripes()
        yield from stripes.written()

    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    parts = docs.select(*columns).mapInArrow(run, "lang string, term string, source string, documents long, n long")
    by_source = parts.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("documents").alias("documents"), F.sum("n").alias("n")
    )
    return by_source.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("stripe")
    )


def share(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(10^9 * count / total)`` without rounding, for totals up to 9 * 10^15."""
    rest, parts = count, np.zeros_like(count)
    for _ in range(3):
        rest = rest * 1000
        parts, rest = parts * 1000 + rest // total, rest % total
    return parts + 1


def divergences(counts: np.ndarray, totals: np.ndarray, kept: int, smoothing: int) -> tuple[np.ndarray, np.ndarray]:
    """What some terms add: sums for each two sources, and each term's lead in each source.

    ``counts`` has a row for each term and a column for each source.
    """
    by_source = share(counts + smoothing, totals + smoothing * kept)
    overall = share(counts.sum(1) + smoothing, int(totals.sum()) + smoothing * kept)
    between = np.stack([np.abs(by_source - by_source[:, [s]]).sum(0) for s in range(len(totals))])
    return between, np.where(counts > 0, by_source - overall[:, None], 0)


def source_divergence(docs: DataFrame, settings: DivergenceSettings | None = None) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, as the module describes.

    Reads ``lang``, ``source`` and ``text``.
    """
    limits = settings or DivergenceSettings()
    spark = docs.sparkSession
    path = new_run_dir(spark, "stripes") + "/merged"
    merged_stripes(docs, limits).where(F.col("term").isNull() | (F.col("documents") >= limits.documents)).write.parquet(path)
    stripes = spark.read.parquet(path)
    kept = stripes.where(F.col("term").isNotNull())

    occurring = stripes.where(F.col("term").isNull()).select("lang", F.inline("stripe")).select("lang", "source")
    totals = kept.select("lang", F.inline("stripe")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("kept"))
    groups = occurring.join(totals, ["lang", "source"], "left").groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("members")
    )

    def diverge(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for lang in table["lang"].unique():
                part = table.filter(pa.compute.equal(table["lang"], lang)).combine_chunks()
                sources, terms = np.array(part["sources"][0].as_py(), object), part["term"].to_numpy()
                totals, kept = np.array(part["totals"][0].as_py()), part["kept"][0].as_py()
                counts = part["counts"].combine_chunks().flatten().to_numpy().reshape(-1, len(sources))
                between, lead = divergences(counts, totals, kept, limits.smoothing)
                yield from _rows(lang.as_py(), sources, terms, between, lead, limits.terms)

    def _rows(lang, sources, terms, between, lead, most) -> Iterator[pa.RecordBatch]:
        one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
        found = [("pair", sources[one], sources[other], between[one, other])]
        for s, source in enumerate(sources):
            at = heapq.nsmallest(most, np.flatnonzero(lead[:, s] > 0), key=lambda i: (-lead[i, s], terms[i]))
            found.append(("term", [source] * len(at), terms[at], lead[at, s]))
        for part, source, item, value in found:
            frame = {"lang": lang, "source": source, "part": part, "item": item, "value": value}
            yield pa.RecordBatch.from_pandas(pd.DataFrame(frame), schema=result, preserve_index=False)

    result = pa.schema([(c, pa.string()) for c in ("lang", "source", "part", "item")] + [("value", pa.int64())])
    with_totals = kept.join(groups, "lang").join(vocabulary, "lang").select(
        "lang",
        "term",
        "kept",
        F.col("members.source").alias("sources"),
        F.col("members.total").alias("totals"),
        F.expr("transform(members.source, s -> coalesce(map_from_entries(stripe)[s], 0L))").alias("counts"),
    )
    given = with_totals.mapInArrow(diverge, "lang string, source string, part string, item string, value long")
    pairs = groups.select("lang", F.explode("members.source").alias("source"), F.lit("pair").alias("part"), F.col("members.source").alias("others"))
    pairs = pairs.select("lang", "source", "part", F.explode("others").alias("item"), F.lit(0).cast("long").alias("value"))
    values = given.unionByName(pairs.where("source != item")).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return values.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= limits.terms))
