"""Credentials in texts, told from examples by how many owners use the same value.

Patterns alone can't tell a leaked credential from one that everybody copied out
of a manual.  The scan therefore counts, over all texts, how many repositories and
owners have each value, and judges every finding by that:

``example``
    more than ``owners`` owners have the value, so it protects nothing;
``live``
    few owners have it and it looks random, so it is worth an alarm;
``weak``
    few owners have it, but it looks like a word or a placeholder.

Four kinds of findings (:data:`KINDS`) are looked for.  The first three follow from
their pattern.  A ``token`` is any other long string of credential characters that
looks random; by itself that is no proof, so it counts only while it is no example,
and if its letters are not of both cases only where the same value is a finding of
another kind elsewhere.  Values are compared by hash and never leave the texts.

Defined results for odd input: a null or empty text has no finding; a null owner
or repository counts as one more of its kind; repeated rows and ids are scanned one
by one and belong to one repository; further columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stay_analytics.sources.storage import new_run_dir

#: Pattern, group with the value and its least length, for each kind in the order of equal starts.
KINDS = {
    "assign": (
        re.compile(
            r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
        ),
        1,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
    "token": (re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 0, 20),
}
ORDER = {kind: place for place, kind in enumerate(KINDS)}
#: Bits that each character of a random-looking value carries at least.
RANDOM_BITS = 3.0
#: More owners than these make a value an example.
OWNERS = 3


def looks_random(value: str) -> bool:
    """Letters and digits in a mix without much repetition, as generated values have it."""
    if len(value) < 16 or not re.search("[A-Za-z]", value) or not re.search("[0-9]", value):
        return False
    return -sum(n * math.log2(n / len(value)) for n in Counter(value).values()) >= RANDOM_BITS * len(value)


def findings(text: str) -> list[dict]:
    """All findings of a text by start, then kind; a token only where no other finding is."""
    found = []
    taken = bytearray(len(text))
    for kind, (pattern, group, least) in KINDS.items():
        for match in pattern.finditer(text):
            value = match[group]
            if len(value) < least:
                continue
            start, end = match.span()
            random = looks_random(value)
            mixed = value.lower() != value != value.upper()
            if kind == "token":
                if not random or taken.find(1, start, end) >= 0:
                    continue
            else:
                taken[start:end] = b"\1" * (end - start)
            key = hashlib.blake2b(value.encode(), digest_size=16).digest()
            found.append({"start": start, "place": ORDER[kind], "end": end, "key": key, "random": random, "mixed": mixed})
    return sorted(found, key=lambda f: (f["start"], f["place"]))


FOUND = "array<struct<start: int, place: int, end: int, key: binary, random: boolean, mixed: boolean>>"


def _with_findings(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """``row``, ``doc_id``, ``repository``, ``owner`` and ``found`` of every input row."""
    entry = pa.struct(
        [("start", pa.int32()), ("place", pa.int32()), ("end", pa.int32()), ("key", pa.binary()), ("random", pa.bool_()), ("mixed", pa.bool_())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array((findings(text or "") for text in batch.column("text").to_pylist()), pa.list_(entry))
            kept = batch.schema.names[:-1]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), found], [*kept, "found"])

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        repository.cast("string").alias("repository"),
        owner.cast("string").alias("owner"),
        "text",
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"row long, doc_id {id_type}, repository string, owner string, found {FOUND}")


def ownership(found: DataFrame) -> DataFrame:
    """``key``, ``owners``, ``repositories`` and ``known`` of every value, over all texts.

    ``known`` says that the value is a finding by its pattern somewhere.  Rows are
    counted in steps, each pre-aggregated, so a value that is in most texts is
    never gathered.
    """
    each = found.select("owner", "repository", F.inline("found"))
    known = F.max(F.col("place") != ORDER["token"]).alias("known")
    by_repository = each.groupBy("key", "owner", "repository").agg(known)
    by_owner = by_repository.groupBy("key", "owner").agg(F.count("*").alias("n"), F.max("known").alias("known"))
    return by_owner.groupBy("key").agg(
        F.count("*").alias("owners"), F.sum("n").alias("repositories"), F.max("known").alias("known")
    )


def scan_secrets(
    docs: DataFrame, repository: str | Column = "doc_id", owner: str | Column = "source", owners: int = OWNERS
) -> DataFrame:
    """``doc_id`` and ``secrets`` of every input row.

    ``secrets`` lists ``start``, ``end`` (in code points, exclusive), ``kind``,
    ``verdict``, ``owners`` and ``repositories`` of each finding, by start and kind.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "secrets")
    columns = [F.col(c) if isinstance(c, str) else c for c in (repository, owner)]
    _with_findings(docs, *columns).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    ownership(found).write.parquet(f"{folder}/owners")
    usage = spark.read.parquet(f"{folder}/owners")

    judged = found.select("row", F.inline("found")).join(usage, "key")
    example = F.col("owners") > owners
    judged = judged.where((F.col("place") != ORDER["token"]) | (~example & (F.col("mixed") | F.col("known"))))
    secret = F.struct(
        "start",
        "place",
        "end",
        F.element_at(F.array(*map(F.lit, KINDS)), F.col("place") + 1).alias("kind"),
        F.when(example, "example").when(F.col("random"), "live").otherwise("weak").alias("verdict"),
        "owners",
        "repositories",
    )
    secrets = judged.groupBy("row").agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    public = "start: int, end: int, kind: string, verdict: string, owners: long, repositories: long"
    named = F.transform("secrets", lambda s: F.struct(*(s[c.split(":")[0]].alias(c.split(":")[0]) for c in public.split(", "))))
    return found.select("row", "doc_id").join(secrets, "row", "left").select(
        "doc_id", F.coalesce(named, F.array().cast(f"array<struct<{public}>>")).alias("secrets")
    )
