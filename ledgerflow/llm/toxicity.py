"""Toxic passages found by a small recurrent network that reads words and their characters in both directions.

Each word enters as the sum of a vector for the word, the mean of vectors for its runs of characters,
and the strongest log odds among these runs, all hashed. Gated recurrent units read windows of words forwards and backwards;
attention pools their states into one score. A text scores as its most toxic window, and windows
overlap by half, so that no passage is cut in all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerflow.llm.fitting import fit_in_task
from ledgerflow.llm.words import Texts, text_groups

WINDOW, STRIDE = 32, 16
WORDS, GRAMS = 1 << 14, 1 << 15
INPUT, STATE = 12, 10


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def sum_rows(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Add up the rows of ``values`` that have the same index."""
    out = np.zeros((size, values.shape[1]), np.float32)
    if len(index):
        order = np.argsort(index, kind="stable")
        starts = np.flatnonzero(np.diff(index[order], prepend=-1))
        out[index[order][starts]] = np.add.reduceat(values[order], starts, axis=0)
    return out


class Inputs:
    """The distinct words of some texts as hashed features, and their windows."""

    def __init__(self, texts: list[str | None]):
        spans = Texts([(t or "").lower() for t in texts]).words()
        hashes, first, self.codes = spans.distinct()
        self.words = (hashes % np.uint64(WORDS)).astype(np.int64)
        own = Texts([f"^{w}$" for w in spans.strings(first)])
        codes, ends = own.codes.astype(np.uint64), np.repeat(own.bounds[1:], np.diff(own.bounds))
        owner, grams = [], []
        word = np.repeat(np.arange(len(own)), np.diff(own.bounds))
        rolling = np.zeros(len(codes), np.uint64)
        for size in range(1, 9):
            rolling = rolling[: len(codes) - size + 1] * np.uint64(0x100000001B3) + codes[size - 1 :]
            if size in (3, 5, 8):
                there = np.flatnonzero(np.arange(len(rolling)) + size <= ends[: len(rolling)])
                value = rolling[there] * np.uint64(0x9E3779B97F4A7C15)
                owner.append(word[there])
                grams.append((value >> np.uint64(49)).astype(np.int64))
        order = np.argsort(np.concatenate(owner), kind="stable")
        self.owner, self.grams = np.concatenate(owner)[order], np.concatenate(grams)[order]
        self.gram_counts = np.maximum(np.bincount(self.owner, minlength=len(self.words)), 1)
        # Windows start every STRIDE words until one reaches the end of its text.
        sizes = np.diff(spans.offsets)
        count = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
        self.text = np.repeat(np.arange(len(texts)), count)
        number = np.arange(len(self.text)) - np.repeat(np.cumsum(count) - count, count)
        start = spans.offsets[:-1][self.text] + number * STRIDE
        self.lengths = np.minimum(WINDOW, spans.offsets[1:][self.text] - start)
        at = start[:, None] + np.arange(WINDOW)
        inside = np.arange(WINDOW) < self.lengths[:, None]
        self.windows = np.where(inside, self.codes[np.minimum(at, max(len(self.codes) - 1, 0))] if len(self.codes) else 0, -1)


class Network:
    """Weights by name: word and gram vectors, and for each direction (0, 1) the gates; then attention and output."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.p = {"words": normal(WORDS, INPUT, scale=0.05), "grams": normal(GRAMS, INPUT, scale=0.05), "attend": normal(2 * STATE, scale=0.3), "out": normal(2 * STATE, scale=0.3), "bias": np.full(1, -1, np.float32)}
        self.gram_odds = np.zeros(GRAMS, np.float32)  # counted, not trained
        for d in (0, 1):
            self.p |= {f"in{d}": normal(INPUT, 3 * STATE, scale=0.3), f"turn{d}": normal(STATE, 3 * STATE, scale=0.3), f"bias{d}": np.zeros(3 * STATE, np.float32)}

        # One unit of each direction starts as a detector of the first two components (see train), which attention follows.
        for d in (0, 1):
            self.p[f"in{d}"][:2, [0, 2 * STATE]] = 1, 2
            self.p[f"bias{d}"][[0, 2 * STATE]] = 1, -2
            self.p["attend"][d * STATE], self.p["out"][d * STATE] = 4, 3

    def vectors(self, x: Inputs) -> np.ndarray:
        """A vector for each distinct word, and one of zeros for the places after the end of a text."""
        grams = np.zeros((len(x.words) + 1, INPUT), np.float32)
        if len(x.grams):
            starts = np.flatnonzero(np.diff(x.owner, prepend=-1))
            grams[x.owner[starts]] = np.add.reduceat(self.p["grams"][x.grams], starts, axis=0)
            grams[:-1] /= x.gram_counts[:, None]
            grams[x.owner[starts], 1] += np.maximum.reduceat(self.gram_odds[x.grams], starts)
        grams[:-1] += self.p["words"][x.words]
        return grams

    def forward(self, vectors: np.ndarray, windows: np.ndarray, keep: bool = False):
        """The score of each window; ``keep`` returns what the way back needs as well."""
        inside = (windows >= 0).astype(np.float32)
        states = np.zeros((WINDOW, len(windows), 2 * STATE), np.float32)
        steps: list[dict[int, tuple]] = [{}, {}]
        for d in (0, 1):
            gates_in = vectors @ self.p[f"in{d}"] + self.p[f"bias{d}"]
            h = np.zeros((len(windows), STATE), np.float32)
            for t in range(WINDOW) if d == 0 else reversed(range(WINDOW)):
                a, b = gates_in[windows[:, t]], h @ self.p[f"turn{d}"]
                z, r = np.split(1 / (1 + np.exp(-(a[:, : 2 * STATE] + b[:, : 2 * STATE]))), 2, axis=1)
                n = np.tanh(a[:, 2 * STATE :] + r * b[:, 2 * STATE :])
                new = h + inside[:, t, None] * z * (n - h)
                if keep:
                    steps[d][t] = (h, z, r, n, b[:, 2 * STATE :])
                h = new
                states[t, :, d * STATE : (d + 1) * STATE] = h
        weight = np.exp(np.clip(states @ self.p["attend"], -20, 20)) * inside.T
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        score = sigmoid(pooled @ self.p["out"] + self.p["bias"])
        return (score, inside, states, steps, weight, pooled) if keep else score

    def gradients(self, x: Inputs, windows: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy of some windows."""
        vectors = self.vectors(x)
        score, inside, states, steps, weight, pooled = self.forward(vectors, windows, keep=True)
        error = ((score - toxic) / len(toxic)).astype(np.float32)
        g = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.p["out"]
        to_weight = np.einsum("bh,tbh->tb", to_pooled, states)
        to_score = weight * (to_weight - (weight * to_weight).sum(axis=0))
        g["attend"] = np.einsum("tb,tbh->h", to_score, states)
        to_states = weight[:, :, None] * to_pooled + to_score[:, :, None] * self.p["attend"]
        places, to_vectors = windows.T.ravel() % len(vectors), np.zeros_like(vectors)
        own = vectors[places]
        for d in (0, 1):
            turn = self.p[f"turn{d}"]
            g[f"turn{d}"] = np.zeros_like(turn)
            to_gates = np.zeros((WINDOW, len(windows), 3 * STATE), np.float32)
            back = np.zeros((len(windows), STATE), np.float32)
            for t in reversed(range(WINDOW)) if d == 0 else range(WINDOW):
                h, z, r, n, b = steps[d][t]
                back = back + to_states[t, :, d * STATE : (d + 1) * STATE]
                there = back * inside[:, t, None]
                to_n = there * z * (1 - n * n)
                to_z = there * (n - h) * z * (1 - z)
                to_r = to_n * b * r * (1 - r)
                to_gates[t] = np.concatenate([to_z, to_r, to_n], axis=1)
                to_turn = np.concatenate([to_z, to_r, to_n * r], axis=1)
                g[f"turn{d}"] += h.T @ to_turn
                back = back - there * z + to_turn @ turn.T
            flat = to_gates.reshape(-1, 3 * STATE)
            g[f"in{d}"], g[f"bias{d}"] = own.T @ flat, flat.sum(axis=0)
            to_vectors += sum_rows(places, flat @ self.p[f"in{d}"].T, len(vectors))
        g["words"] = sum_rows(x.words, to_vectors[:-1], WORDS)
        g["grams"] = sum_rows(x.grams, (to_vectors[:-1] / x.gram_counts[:, None])[x.owner], GRAMS)
        return g

    def windows(self, x: Inputs) -> np.ndarray:
        return self.forward(self.vectors(x), x.windows) if len(x.windows) else np.zeros(0)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The most toxic window of each text; 0 for texts without words."""
        x, out = Inputs(texts), np.zeros(len(texts))
        np.maximum.at(out, x.text, self.windows(x))
        return out


def log_odds(features: np.ndarray, text: np.ndarray, toxic: np.ndarray, size: int, doubt: float = 6.0) -> np.ndarray:
    """How much more often toxic texts have a feature than chance lets expect, and others less; near 0 for rare ones."""
    pairs = np.unique(text * size + features)
    has, label = pairs % size, toxic[pairs // size]
    bad, good = np.bincount(has, label, size), np.bincount(has, 1 - label, size)
    share = toxic.mean()
    return np.log((bad + doubt) / ((bad + good) * share + doubt)) - np.log((good + doubt) / ((bad + good) * (1 - share) + doubt))


def train(texts: list[str | None], toxic: np.ndarray, rounds: int = 150, batch: int = 256, seed: int = 1) -> Network:
    """Fit to texts of which only the whole is labelled.

    A toxic text stands by its window that now looks most toxic, any other by all its windows, those
    that look toxic more often. The first component of the word vectors starts as the words' log odds.
    """
    net, rng, toxic = Network(seed), np.random.default_rng(seed), np.asarray(toxic, float)
    x = Inputs(texts)
    if not len(x.windows) or not 0 < toxic.sum() < len(toxic):
        return net
    spans = Texts([(t or "").lower() for t in texts]).words()
    odds = log_odds(x.words[x.codes], spans.text, toxic, WORDS, 1.0)
    net.p["words"][:, 0] = np.clip(odds, -1, 4) / 2
    order = np.argsort(x.codes, kind="stable")
    start, size = np.searchsorted(x.codes[order], np.arange(len(x.words))), np.bincount(x.codes, minlength=len(x.words))
    repeat = size[x.owner]
    places = order[np.repeat(start[x.owner] - np.cumsum(repeat) + repeat, repeat) + np.arange(repeat.sum())]
    net.gram_odds = (np.clip(log_odds(np.repeat(x.grams, repeat), spans.text[places], toxic, GRAMS), 0, 4) / 2).astype(np.float32)
    strength = np.append(net.vectors(x)[:-1, :2].sum(axis=1), -9)
    score = strength[x.windows].max(axis=1)
    label = toxic[x.text]
    mean, square = ({k: np.zeros_like(v) for k, v in net.p.items()} for _ in range(2))
    for step in range(1, rounds + 1):
        if step % 30 == 0:
            score = np.concatenate([net.forward(net.vectors(x), x.windows[i : i + 20_000]) for i in range(0, len(x.windows), 20_000)])
        if step % 30 == 0 or step == 1:
            best = np.lexsort((-score, x.text))
            best = best[np.diff(x.text[best], prepend=-1) > 0]
            bad, clean = best[label[best] == 1], np.flatnonzero(label == 0)
            hard = clean[np.argsort(-score[clean])[: max(len(clean) // 20, batch)]]
        chosen = np.concatenate([rng.choice(bad, batch // 2), rng.choice(clean, batch // 4), rng.choice(hard, batch // 4)])
        used, windows = np.unique(x.windows[chosen], return_inverse=True)
        part = Part(x, used[used >= 0])
        windows = windows.reshape(-1, WINDOW) - (used[0] < 0)
        for k, slope in net.gradients(part, windows, label[chosen]).items():
            mean[k] += 0.1 * (slope - mean[k])
            square[k] += 0.01 * (slope**2 - square[k])
            net.p[k] -= 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return net


class Part:
    """Some of the distinct words of other inputs."""

    def __init__(self, x: Inputs, which: np.ndarray):
        place = np.full(len(x.words), -1)
        place[which] = np.arange(len(which))
        there = place[x.owner] >= 0
        self.words, self.gram_counts = x.words[which], x.gram_counts[which]
        self.owner, self.grams = place[x.owner[there]], x.grams[there]


def fit_toxicity(sample: DataFrame) -> Network:
    """Train on ``text`` and ``toxic`` (0 or 1) of a bounded sample (see ``labelled_sample``). The order of its rows does not matter."""
    ordered = sample.select("text", "toxic").coalesce(1).sortWithinPartitions(F.desc("toxic"), F.xxhash64("text"), "text")
    return fit_in_task(ordered, lambda rows: train(rows["text"], np.array(rows["toxic"], float)))


def score_toxicity(docs: DataFrame, network: Network, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every whole text; missing and empty texts score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(network)  # of a fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in text_groups(batch.column(1), 500_000):
                yield pa.record_batch([batch.column(0).slice(start, end - start), pa.array(shared.value.score(texts))], [key, "score"])

    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(run, StructType([docs.schema[key], StructField("score", DoubleType())]))
