"""Document rates that give a corpus the wanted share of tokens from each domain.

A classifier trained on a labelled table gives each document a probability for
every domain, so membership is soft.  Rates start at 1 and follow the projected
gradient of the squared relative error between expected and wanted tokens of
the domains: ``rate = max(0, rate - sum(probability * error))``.  Documents with
nearly equal probabilities are added up first, so each step is an aggregate over a
small table; only one number per domain reaches the Spark driver.  The steps go on
until the targets are met or come no closer.

Defined results for odd input: a null or empty text has no tokens and gets a
rate, but does not weigh; without labels of two domains every document belongs
evenly to all wanted ones; domains without any expected tokens are left out of
the error; repeated rows get equal rates; further input columns are ignored.
"""

from __future__ import annotations

import warnings
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stay_analytics.llm.sample import fit_in_task, labelled_sample
from stay_analytics.llm.text import plain_words, utf8
from stay_analytics.sources.storage import ensure_checkpoint_dir

UPPER, DIGITS = bytes(range(65, 91)), b"0123456789"
SYMBOLS, STOPS = b"#*$%&|<>!", b".,;:?"

#: Scaled steps towards the targets are shortened down to this part of a whole one.
LEAST_STEP = 0.01


@dataclass(frozen=True)
class MixingSettings:
    """``per_domain`` bounds the expected training documents of each domain.

    ``grid`` is the number of steps from 0 to 1 in which posteriors are told apart
    for the rates; after every ``steps`` steps the rates are written.
    """

    per_domain: int = 2000
    buckets: int = 1 << 16
    grid: int = 64
    steps: int = 30
    tolerance: float = 0.001
    fit_steps: int = 80


@dataclass
class DomainModel:
    """Softmax regression on hashed words and the share of kinds of characters."""

    domains: list[str]
    words: np.ndarray  # bucket, domain
    shape: np.ndarray  # feature, domain
    centre: np.ndarray
    spread: np.ndarray


def _features(text: str | None, buckets: int) -> tuple[int, np.ndarray, list[float]]:
    """Number of words, buckets of the distinct ones, and measures of form."""
    data = utf8(text)
    words = plain_words(text)
    distinct = set(words)
    size = max(1, len(data))
    share = [(len(data) - len(data.translate(None, kind))) / size for kind in (UPPER, DIGITS, SYMBOLS, STOPS, b"\n")]
    shape = [*share, np.log1p(len(words)), len(distinct) / max(1, len(words)), size / max(1, len(words)) / 10]
    return len(data.split()), np.fromiter((zlib.crc32(w) % buckets for w in distinct), np.int64, len(distinct)), shape


def _posterior(model: DomainModel, buckets: list[np.ndarray], shape: np.ndarray) -> np.ndarray:
    at = np.repeat(np.arange(len(buckets)), [len(b) for b in buckets])
    flat = np.concatenate([*buckets, np.zeros(0, np.int64)]).astype(np.int64)
    logits = ((shape - model.centre) / model.spread) @ model.shape[:-1] + model.shape[-1]
    size = np.sqrt(np.maximum(1, np.bincount(at, minlength=len(buckets))))
    for k in range(len(model.domains)):
        logits[:, k] += np.bincount(at, model.words[flat, k], minlength=len(buckets)) / size
    odds = np.exp(logits - logits.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True)


def fit_domains(sample: pd.DataFrame, domains: list[str], settings: MixingSettings) -> DomainModel:
    """Train on rows of ``text``, ``domain`` and ``weight``."""
    sample = sample[sample["domain"].isin(domains)]
    count = len(domains)
    model = DomainModel(domains, np.zeros((settings.buckets, count)), np.zeros((9, count)), np.zeros(8), np.ones(8))
    if sample["domain"].nunique() < 2:
        return model
    found = [_features(t, settings.buckets)[1:] for t in sample["text"]]
    buckets, shape = [b for b, _ in found], np.array([s for _, s in found])
    model.centre, model.spread = shape.mean(0), shape.std(0) + 1e-6
    truth = np.eye(count)[[domains.index(d) for d in sample["domain"]]]
    weight = sample["weight"].to_numpy(float)
    weight /= weight.sum()
    at = np.repeat(np.arange(len(buckets)), [len(b) for b in buckets])
    flat = np.concatenate(buckets)
    size = np.sqrt(np.maximum(1, np.bincount(at, minlength=len(buckets))))
    seen = np.bincount(flat, minlength=settings.buckets) >= 3  # words of one text teach nothing
    form = np.column_stack(((shape - model.centre) / model.spread, np.ones(len(shape))))
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in (model.words, model.shape)]
    for step in range(1, settings.fit_steps + 1):
        error = (_posterior(model, buckets, shape) - truth) * weight[:, None]
        slope = np.stack([np.bincount(flat, (error[:, k] / size)[at], minlength=settings.buckets) for k in range(count)], 1)
        for w, s, (mean, square) in zip((model.words, model.shape), (slope * seen[:, None], form.T @ error), moments, strict=True):
            mean += 0.1 * (s - mean)
            square += 0.01 * (s * s - square)
            w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return model


def with_domains(docs: DataFrame, labels: DataFrame, domains: list[str], settings: MixingSettings) -> DataFrame:
    """Add ``tokens`` (words) and ``posterior`` (one chance per domain) to every document."""
    sample = labelled_sample(docs, labels, "domain", settings.per_domain)
    model = fit_in_task(sample, lambda rows: fit_domains(rows.sort_values(["doc_id", "text"], ignore_index=True), domains, settings))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("tokens long, posterior array<double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_features(text, settings.buckets) for text in batch]
            shape = np.array([s for _, _, s in found]).reshape(-1, 8)
            chance = _posterior(shared.value, [b for _, b, _ in found], shape)
            yield pd.DataFrame({"tokens": [n for n, _, _ in found], "posterior": list(chance)})

    return docs.withColumn("_found", predict("text")).select(*docs.columns, "_found.tokens", "_found.posterior")


def solve_rates(members: DataFrame, targets: list[float], settings: MixingSettings) -> DataFrame:
    """``members`` with the ``rate`` of each row, such that the domains' expected tokens meet ``targets``.

    Rows whose posteriors are equal on a grid share a rate, so the steps run over
    one row for each cell in use.  Where the targets can't be met, the rates come
    as close as they can, and a warning names the shares that are missed.
    """
    domains = range(len(targets))
    cell = F.transform("posterior", lambda p: F.round(p * settings.grid).cast("int"))
    placed = members.withColumn("_cell", cell)
    sums = [F.sum(F.col("tokens") * F.col("posterior")[k]).alias(f"d{k}") for k in domains]
    cells = placed.groupBy("_cell").agg(F.sum("tokens").alias("of_cell"), *sums).withColumn("rate", F.lit(1.0)).checkpoint()

    def measure(rate: Column) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens of the domains, and how they answer to a change of the rates above zero."""
        at = cells.withColumn("_rate", rate)
        totals = [F.sum(F.col(f"d{k}") * F.col("_rate")).alias(f"e{k}") for k in domains]
        both = {f"a{j}_{k}": F.try_divide(F.col(f"d{j}") * F.col(f"d{k}"), "of_cell") for j in domains for k in domains}
        answers = [F.sum(F.when(F.col("_rate") > 0, value)).alias(name) for name, value in both.items()]
        found = np.array([x or 0.0 for x in at.agg(*totals, *answers).first()])
        return found[: len(targets)], found[len(targets) :].reshape(len(targets), -1)

    def missing(now: np.ndarray) -> np.ndarray:
        return np.where(start > 0, (now - wanted) / np.maximum(start, 1e-9), 0.0)

    wanted = np.array(targets, float)
    rate = F.col("rate")
    now, answers = measure(rate)
    start = now
    missed = np.inf
    # Steps scaled by the answers meet most targets at once; where they no longer help, plain ones go on.
    size = 1.0
    for step in range(1, 10_000):
        error = missing(now)
        if (np.abs(error) * start <= settings.tolerance * np.maximum(wanted, 1e-9)).all():
            break
        if step % settings.steps == 0:
            cells = cells.withColumn("rate", rate).checkpoint()
            rate = F.col("rate")
            if np.square(error).sum() > 0.99 * missed:
                shares = (now / np.maximum(wanted, 1e-9)).round(3).tolist()
                warnings.warn(f"the domains get these parts of their wanted tokens: {shares}", stacklevel=2)
                break
            missed = np.square(error).sum()
        scaled = size > LEAST_STEP
        slope = size * np.linalg.pinv(answers, rcond=1e-9, hermitian=True) @ (now - wanted) if scaled else error
        change = sum((F.col(f"d{k}") * float(slope[k]) for k in domains), F.lit(0.0))
        moved = F.greatest(F.lit(0.0), rate - F.coalesce(F.try_divide(change, "of_cell"), F.lit(0.0)))
        then = measure(moved)
        if scaled and np.square(missing(then[0])).sum() > 0.99 * np.square(error).sum():
            size /= 4
            continue
        rate, (now, answers) = moved, then
    return placed.join(cells.select("_cell", rate.alias("rate")), "_cell").drop("_cell")


def mix(docs: DataFrame, labels: DataFrame, weights: dict[str, float], settings: MixingSettings | None = None) -> DataFrame:
    """All documents, some repeated, such that the domains' tokens have the wanted shares."""
    rates = mixing_rates(docs, labels, weights, keep_all=True, settings=settings)
    extra = rates.where("copies > 1").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    repeated = docs.join(extra, "doc_id", "left")
    times = F.sequence(F.lit(1), F.coalesce("_copies", F.lit(1)))
    return repeated.withColumn("_copy", F.explode(times)).select(*docs.columns)


def mixing_rates(
    docs: DataFrame,
    labels: DataFrame,
    weights: dict[str, float],
    keep_all: bool = False,
    settings: MixingSettings | None = None,
) -> DataFrame:
    """Each ``doc_id`` with ``tokens``, ``posterior``, ``rate`` and ``copies``.

    ``labels`` has ``doc_id`` and ``domain``; ``weights`` are the wanted shares of
    tokens.  The corpus keeps its size, or with ``keep_all`` grows until no domain
    has to be thinned, so that scarce domains repeat and no document is lost.
    ``copies`` rounds the rate up or down by a hash of the document, which keeps
    the expected totals.
    """
    limits = settings or MixingSettings()
    ensure_checkpoint_dir(docs.sparkSession)
    domains = sorted(weights)
    members = with_domains(docs.select("doc_id", "text"), labels, domains, limits)
    narrow = members.select("doc_id", F.xxhash64("text").alias("of_text"), "tokens", "posterior").checkpoint()
    totals = narrow.agg(*[F.sum(F.col("tokens") * F.col("posterior")[k]).alias(f"d{k}") for k in range(len(domains))])
    have = np.array([x or 0.0 for x in totals.first()])
    share = np.array([weights[d] for d in domains]) / sum(weights.values())
    total = max(have[share > 0] / share[share > 0]) if keep_all else have.sum()
    rated = solve_rates(narrow, (share * total).tolist(), limits)
    chance = F.pmod(F.xxhash64("doc_id", "of_text"), F.lit(1_000_003)) / 1_000_003
    least = F.greatest(F.lit(1), F.floor(F.col("rate") + chance)) if keep_all else F.floor(F.col("rate") + chance)
    return rated.withColumn("copies", least.cast("int")).drop("of_text")
