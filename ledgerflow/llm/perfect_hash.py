"""A minimal perfect hash function: it maps n known integers to 0 .. n - 1, each to its own, in about four bits an integer.

Keys are dealt into buckets, and each bucket is built on its own by a task. On each level, a bucket has
two places for every key that is left; keys that are alone in their place keep it, and the others go to
the next level. A key's number is the count of kept places before its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import mix

BUCKET_KEYS = 1 << 16
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def scatter(keys: np.ndarray, level: int, places: np.ndarray) -> np.ndarray:
    """A place below ``places`` for each key."""
    return mix(keys + np.uint64((level + 1) * int(_GOLDEN) % 2**64)) % places


def bucket_levels(keys: np.ndarray) -> Iterator[np.ndarray]:
    """For each level of a bucket, which of its places are kept."""
    level = 0
    while len(keys):
        places = np.uint64(2 * len(keys))
        at = scatter(keys, level, places)
        kept = np.bincount(at.astype(np.int64), minlength=int(places)) == 1
        yield kept
        keys, level = keys[~kept[at]], level + 1


class PerfectHash:
    def __init__(self, buckets: int, levels: list[dict[int, np.ndarray]]):
        """``levels`` holds, for each level, the kept places of the buckets that reach it."""
        self.buckets, self.levels, self.size = buckets, [], 0
        for level in levels:
            sizes = np.zeros(buckets, np.int64)
            sizes[list(level)] = [len(kept) for kept in level.values()]
            starts = np.cumsum(sizes) - sizes
            kept = np.concatenate([level[b] for b in sorted(level)])
            packed = np.packbits(kept, bitorder="little")
            # Kept places before each byte, and within a byte by a mask.
            before = self.size + np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.levels.append((sizes.astype(np.uint64), starts, packed, before))
            self.size += int(kept.sum())

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. One that was not built in gets any number, or -1: compare the key stored under it."""
        keys = keys.astype(np.uint64)
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        bucket = (mix(keys) % np.uint64(self.buckets)).astype(np.int64)
        for level, (sizes, starts, packed, before) in enumerate(self.levels):
            left = left[sizes[bucket[left]] > 0]
            own = bucket[left]
            at = starts[own] + scatter(keys[left], level, sizes[own]).astype(np.int64)
            byte, bit = at >> 3, (at & 7).astype(np.uint8)
            kept = packed[byte] >> bit & 1 == 1
            below = np.bitwise_count(packed[byte] & ((1 << bit) - 1).astype(np.uint8))
            out[left[kept]] = (before[byte] + below)[kept]
            left = left[~kept]
        return out


def build_perfect_hash(keys: DataFrame, column: str) -> PerfectHash:
    """The function for the distinct values of ``column``, integers of at least 0. Only its bits reach the driver."""
    distinct = keys.select(F.col(column).alias("key")).distinct()
    buckets = max(1, math.ceil(distinct.count() / BUCKET_KEYS))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).astype(np.uint64)
            yield pa.record_batch([batch.column(0), pa.array((mix(own) % np.uint64(buckets)).astype(np.int32))], ["key", "bucket"])

    def build(table: pa.Table) -> pa.Table:
        kept = list(bucket_levels(table["key"].to_numpy().astype(np.uint64)))
        bits = [np.packbits(k).tobytes() for k in kept]
        return pa.table({"bucket": [table["bucket"][0].as_py()] * len(kept), "level": range(len(kept)), "places": [len(k) for k in kept], "bits": bits},
                        pa.schema([("bucket", pa.int32()), ("level", pa.int32()), ("places", pa.int64()), ("bits", pa.binary())]))

    placed = distinct.mapInArrow(place, "key long, bucket int").groupBy("bucket")
    levels: list[dict[int, np.ndarray]] = []
    for row in placed.applyInArrow(build, "bucket int, level int, places long, bits binary").orderBy("level", "bucket").toArrow().to_pylist():
        if row["level"] == len(levels):
            levels.append({})
        levels[-1][row["bucket"]] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=row["places"]).astype(bool)
    return PerfectHash(buckets, levels)
