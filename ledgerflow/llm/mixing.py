"""Mixing documents to target weights when no document belongs wholly to one domain.

A classifier trained on a labelled table gives each document a probability for each domain. The
document rates, how often each document is wanted, then solve a least-squares problem: the expected tokens of
each domain should equal its target, with rates of at least 0 and as near to 1 as that allows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.llm.fitting import fit_in_task
from ledgerflow.llm.toxicity import Network
from ledgerflow.llm.words import Texts, text_groups
from ledgerflow.session import work_dir

FEATURES = 1 << 15
#: Keeps the weights finite where no rates reach a target; too small to matter elsewhere.
DAMPING = 1e-9
log = logging.getLogger(__name__)


def bags(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word its text and its hashed feature, and the number of words of each text."""
    words = Texts([(t or "").lower() for t in texts]).words()
    return words.text, (words.hashes % np.uint64(FEATURES)).astype(np.int64), np.diff(words.offsets)


@dataclass
class DomainModel:
    """Multinomial logistic regression on the shares of hashed words, on a scale of square roots."""

    domains: list[str]
    weights: np.ndarray  # features x domains
    bias: np.ndarray

    def posteriors(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        text, feature, sizes = bags(texts)
        sums = np.stack([np.bincount(text, w[feature], len(texts)) for w in self.weights.T], axis=1)
        return softmax(sums / np.sqrt(np.maximum(sizes, 1))[:, None] + self.bias), sizes


@dataclass
class ToxicShare:
    """A toxicity network as a classifier of two domains, ``clean`` and ``toxic``."""

    network: Network
    domains = ("clean", "toxic")

    def posteriors(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        toxic = self.network.score(texts).astype(float)
        return np.stack([1 - toxic, toxic], axis=1), bags(texts)[2]


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_domains(sample: DataFrame, rounds: int = 150) -> DomainModel:
    """Fit on ``text`` and ``domain`` of a bounded sample (see ``labelled_sample``). The order of its rows does not matter."""
    return fit_in_task(sample.select("text", "domain").coalesce(1).sortWithinPartitions("text", "domain"), lambda rows: train_domains(rows, rounds))


def train_domains(rows: dict[str, list], rounds: int) -> DomainModel:
    """Gradient steps that grow smaller for features that have moved much."""
    domains = sorted(set(rows["domain"])) or ["all"]
    text, feature, sizes = bags(rows["text"])
    key, counts = np.unique(text * FEATURES + feature, return_counts=True)
    text, feature = key // FEATURES, key % FEATURES
    value = counts / np.sqrt(np.maximum(sizes, 1))[text]
    goal = np.array([[d == own for d in domains] for own in rows["domain"]], float).reshape(-1, len(domains))
    weights, bias = np.zeros((FEATURES, len(domains))), np.log((goal.sum(axis=0) + 1) / (len(goal) + len(domains)))
    speed = np.zeros_like(weights)
    for _ in range(rounds if len(goal) and len(domains) > 1 else 0):
        scores = np.stack([np.bincount(text, value * w[feature], len(goal)) for w in weights.T], axis=1) + bias
        error = (softmax(scores) - goal) / len(goal)
        slope = np.stack([np.bincount(feature, value * e[text], FEATURES) for e in error.T], axis=1) + 1e-5 * weights
        speed += slope**2
        weights -= 0.3 * slope / np.sqrt(speed + 1e-10)
        bias -= error.sum(axis=0)
    return DomainModel(domains, weights.astype(np.float32), bias)


def scaled_steps(look: Callable, goal: np.ndarray, used: np.ndarray, tolerance: float, max_rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """The weights of the domains that bring the ``used`` ones to their goals, and the shares they give.

    A document's rate is 1 less its weighted posteriors, and at least 0. ``look`` sums, for some weights,
    tokens x rate x rate, tokens x rate x posterior, and tokens x posterior x posterior where the rate
    is positive. The inverse of the last scales each step, so that posteriors that hardly differ cost no more steps.
    """
    weights, eye = np.zeros(len(goal)), DAMPING * np.eye(int(used.sum()))

    def value(weights: np.ndarray, squares: float) -> float:
        return squares / 2 + weights @ goal + DAMPING / 2 * weights @ weights

    squares, now, curve = look(weights)
    for _ in range(max_rounds):
        slope = np.where(used, goal - now + DAMPING * weights, 0.0)
        if np.abs(slope).max() <= tolerance / 2:
            return weights, now
        step = np.zeros(len(goal))
        step[used] = -np.linalg.solve(curve[np.ix_(used, used)] + eye, slope[used])
        before, size = value(weights, squares), 1.0
        squares, now, curve = look(weights + step)
        while value(weights + size * step, squares) > before + 1e-4 * size * (slope @ step) + 1e-12 * abs(before) and size > 1e-9:
            size /= 4
            squares, now, curve = look(weights + size * step)
        weights = weights + size * step
    raise RuntimeError(f"document rates did not settle in {max_rounds} steps: shares {now}, wanted {goal}")


def fit_weights(look: Callable, domains: list[str], goal: np.ndarray, tolerance: float, max_rounds: int) -> np.ndarray:
    """The weights that meet all goals that can be met. The others are logged.

    A domain of which there is too little everywhere is left to itself, so that it does not displace the
    others; one of which there is too much everywhere comes down as far as halving the way allows.
    """
    start, goal, used = look(np.zeros(len(goal)))[1], goal.copy(), np.ones(len(goal), bool)
    weights = np.zeros(len(goal))
    while used.any():
        weights, now = scaled_steps(look, goal, used, tolerance, max_rounds)
        miss = np.where(used, now - goal, 0.0)
        worst = int(np.abs(miss).argmax())
        if abs(miss[worst]) <= tolerance:
            return weights
        log.warning("no document rates give %s a share of %.4f of the tokens; it has %.4f", domains[worst], goal[worst], start[worst])
        if miss[worst] > 0 and start[worst] - goal[worst] > tolerance:
            goal[worst] = (goal[worst] + start[worst]) / 2
        else:
            used[worst] = False
    return np.zeros(len(goal))


def mix(docs: DataFrame, model: DomainModel | ToxicShare, targets: dict[str, float], key: str = "doc_id", text: str = "text", tolerance: float = 1e-4, max_rounds: int = 60, seed: int = 5, ceilings: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens`` (words), ``posteriors`` by the model's domains, ``rate`` and ``copies`` of every row.

    ``targets`` are shares of all tokens; domains that it lacks have a target of 0. With ``ceilings``
    they are the most that these domains may have: where there is less nothing changes, and domains
    without a target keep their tokens. Shares are met to within ``tolerance``; those that no rates
    can meet are logged, and a fit that does not settle is an error. ``copies`` is the
    rate rounded up or down at random, with the rate as its mean, by a seeded hash of the id. A row
    without words takes no part in the fit. Repeated rows get the same values.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)  # FEATURES x domains numbers
    kinds = range(len(model.domains))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in text_groups(batch.column(1)):
                found, sizes = shared.value.posteriors(texts)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(end - start + 1) * len(kinds), pa.int32()), pa.array(found.ravel()))
                yield pa.record_batch([batch.column(0).slice(start, end - start), pa.array(sizes, pa.int64()), lists], ["doc_id", "n_tokens", "posteriors"])

    path = work_dir(spark, "domain_posteriors")
    schema = StructType.fromDDL("doc_id long, n_tokens long, posteriors array<double>")
    docs.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(run, schema).write.parquet(path)
    rows = spark.read.parquet(path)

    posteriors = [F.get("posteriors", F.lit(k)) for k in kinds]
    pairs = [(j, k) for j in kinds for k in kinds if j <= k]

    def rate(weights: np.ndarray):
        return F.greatest(F.lit(0.0), 1 - sum((F.lit(float(w)) * p for w, p in zip(weights, posteriors, strict=True)), F.lit(0.0)))

    def sums(weights: np.ndarray) -> list[float]:
        own = rows.select(rate(weights).alias("rate"), "n_tokens", "posteriors")
        wanted, there = F.col("n_tokens") * F.col("rate"), F.when(F.col("rate") > 0, F.col("n_tokens")).otherwise(0)
        found = own.agg(F.sum(wanted * F.col("rate")), *[F.sum(wanted * p) for p in posteriors], *[F.sum(there * posteriors[j] * posteriors[k]) for j, k in pairs])
        return [x or 0.0 for x in found.first()]

    start = np.array(sums(np.zeros(len(kinds)))[1 : len(kinds) + 1])
    total = start.sum()

    def look(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        squares, *rest = np.array(sums(weights)) / total
        curve = np.zeros((len(kinds), len(kinds)))
        for (j, k), x in zip(pairs, rest[len(kinds) :], strict=True):
            curve[j, k] = curve[k, j] = x
        return squares, np.array(rest[: len(kinds)]), curve

    shares = np.array([targets.get(d, 0.0) for d in model.domains])
    for domain in sorted(d for d, share in targets.items() if share and d not in model.domains and not ceilings):
        log.warning("the model does not know %s, so its target cannot be met", domain)
    weights = np.zeros(len(kinds))
    if total and (shares.sum() or ceilings):
        if ceilings:
            limited, now = np.array([d in targets for d in model.domains]), start / total
            goal = np.where(limited, np.minimum(now, shares * now[~limited].sum() / (1 - shares.sum())), now)
        else:
            goal = shares / shares.sum()
        weights = fit_weights(look, model.domains, goal, tolerance, max_rounds)
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / float(1 << 30))
    return rows.withColumn("rate", rate(weights)).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def thin(docs: DataFrame, mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs``, with all its columns, without the rows that get no copy; none is repeated."""
    path = work_dir(docs.sparkSession, "left_out")
    mixed.filter("copies = 0").select(F.col("doc_id").alias("left_out")).distinct().write.parquet(path)
    gone = docs.sparkSession.read.parquet(path)
    return docs.join(gone, docs[key].eqNullSafe(gone["left_out"]), "left_anti")
