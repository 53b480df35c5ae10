"""Secrets in texts: known forms by pattern, others because they look random where ordinary words do not.

A run of letters and digits is put to a battery of tests in the alphabet that it seems to be written
in: how evenly it uses the alphabet (chi-squared), how often it changes between capitals, small
letters and digits (runs), and how far neighbours agree (serial correlation). Two questions decide.
Would ordinary writing of this length look as random? That probability shrinks with length, and the
false discovery rate over all runs of the corpus is held at ``rate``. And does the run pass as random
itself?
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.session import work_dir

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
KINDS = ["assign", "access", "hex", "random"]

DIGITS, SMALL, CAPITALS = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings from the narrowest alphabet to the widest.
ALPHABETS = [SMALL, CAPITALS, DIGITS + "abcdef", DIGITS + "ABCDEF", CAPITALS + "234567", DIGITS + SMALL, DIGITS + CAPITALS, CAPITALS + SMALL + DIGITS, CAPITALS + SMALL + DIGITS + "+/", CAPITALS + SMALL + DIGITS + "-_", CAPITALS + SMALL + DIGITS + "+/-_"]
#: In ordinary writing two letters agree this often, and a word changes its kind of character this often.
LETTER_AGREEMENT, KIND_CHANGE = 0.066, 0.08


def _below(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2))


def _kind(char: str) -> int:
    return 0 if char.isdigit() else 1 if char.islower() else 2 if char.isupper() else 3


def battery(run: str) -> tuple[float, float]:
    """The probability that ordinary writing looks as random as ``run``, and that random text looks as ordinary.

    Letters of one case have no changes of kind, so only their evenness tells them from words; that
    takes a run of some hundred letters. Digits alone are never told from ordinary numbers.
    """
    kinds = [_kind(c) for c in run]
    one_kind = len({k for k in kinds if k < 3}) < 2
    if one_kind and set(kinds) not in ({1}, {2}):
        return 1.0, 0.0
    alphabet = next(a for a in ALPHABETS if set(run) <= set(a))
    n, k = len(run), len(alphabet)
    agree = sum(c * (c - 1) for c in map(run.count, set(run)))
    chi = k * (agree + n) / n - n
    spread = math.sqrt(2 * (k - 1) * (n - 1) / n)
    extra = (n - 1) * (k * LETTER_AGREEMENT - 1)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    shares = [sum(_kind(c) == kind for c in alphabet) / k for kind in range(4)]
    same, cubes = sum(q * q for q in shares), sum(q**3 for q in shares)
    expected = (n - 1) * (1 - same)
    deviation = math.sqrt((n - 1) * same * (1 - same) + 2 * (n - 2) * max(0.0, cubes - same * same))
    at = [alphabet.index(c) for c in run]
    mean = sum(at) / n
    variance = sum((x - mean) ** 2 for x in at) or 1.0
    serial = sum((x - mean) * (y - mean) for x, y in zip(at, at[1:])) / variance
    # Under random text, two-sided for the correlation and towards order for the others.
    random = [_below(-(chi - k + 1) / spread), 2 * _below(-abs(serial + 1 / n) * math.sqrt(n))]
    random += [] if one_kind else [_below((changes - expected) / deviation)]
    # Under ordinary writing: as even, and as many changes of kind (a Chernoff bound of the binomial tail).
    even = _below((chi - k + 1 - extra) / math.sqrt(spread**2 + 4 * max(extra, 0.0) + 1)) if extra > 0 else 1.0
    share = changes / (n - 1)
    change = 1.0
    if share > KIND_CHANGE:
        rest = (1 - share) * math.log((1 - share) / (1 - KIND_CHANGE)) if share < 1 else 0.0
        change = math.exp(-(n - 1) * (share * math.log(share / KIND_CHANGE) + rest))
    product = max(even * change, 1e-300)
    return min(1.0, product * (1 - math.log(product))), min(1.0, len(random) * min(random))


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the secrets whose form is known, leftmost and without overlaps within a kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", rate: float = 0.001, random_level: float = 0.001) -> DataFrame:
    """``key``, ``known`` and ``spans`` of every whole text: arrays of ``kind``, ``start`` and ``end`` in code points.

    ``known`` holds the secrets of known form; ``spans`` adds the runs that look random, do not touch
    a known one, and are found at a false discovery rate of ``rate`` over the corpus. A missing text
    has none; repeated rows stay.
    """
    spark = docs.sparkSession
    span = "struct<start int, kind int, end int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        scored = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("ordinary", pa.int32())]))
        for batch in batches:
            known, runs = [], []
            for value in batch.column(1).to_pylist():
                found = known_secrets(value or "")
                known.append([{"start": s, "kind": k, "end": e} for s, k, e in found])
                others = []
                for match in RUN.finditer(value or ""):
                    if all(e <= match.start() or s >= match.end() for s, _, e in found):
                        ordinary, random = battery(match[0])
                        # In tenths of a decimal power, rounded towards 1, so that equal values can be counted.
                        level = math.ceil(10 * math.log10(max(ordinary, 1e-100))) if random >= random_level else 0
                        others.append({"start": match.start(), "end": match.end(), "ordinary": level})
                runs.append(others)
            yield pa.record_batch([batch.column(0), pa.array(known, kind), pa.array(runs, scored)], [key, "known", "runs"])

    schema = StructType([docs.schema[key], *StructType.fromDDL(f"known array<{span}>, runs array<struct<start int, end int, ordinary int>>").fields])
    path = work_dir(spark, "secret_runs")
    docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(run, schema).write.parquet(path)
    found = spark.read.parquet(path)
    # Benjamini-Hochberg over all runs, from the at most 1,001 levels.
    levels = found.select(F.explode("runs").alias("r")).groupBy("r.ordinary").count().orderBy("ordinary").collect()
    total, seen, limit = sum(x["count"] for x in levels), 0, None
    for x in levels:
        seen += x["count"]
        if 10 ** (x["ordinary"] / 10) <= rate * seen / total:
            limit = x["ordinary"]
    random = F.filter("runs", lambda r: r["ordinary"] <= F.lit(limit if limit is not None else -10_000))
    random = F.transform(random, lambda r: F.struct(r["start"].alias("start"), F.lit(3).alias("kind"), r["end"].alias("end")))
    return found.select(key, "known", F.array_sort(F.concat("known", random)).alias("spans"))
