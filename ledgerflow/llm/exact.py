"""Exact duplicates between a new batch and immutable snapshots, screened by binary fuse filters.

A snapshot is a table of the distinct texts' digests with a static filter for each bucket of them,
prepared once and used for every batch that follows. A filter takes about nine bits a text, misses none of its texts and passes one in 256 others. Most
new texts end there; only the rest are looked up among the snapshot's digests and compared with its
texts byte by byte. Copies within the batch are grouped before, so a text with many copies is one row.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.words import mix
from ledgerflow.session import work_dir


def _places(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three places of each key, in neighbouring segments, and its fingerprint."""
    h = mix(keys + np.uint64(seed))
    first = ((h >> np.uint64(32)) * np.uint64(segment * segments)) >> np.uint64(32)
    low = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & low)
    third = (first + np.uint64(2 * segment)) ^ (h & low)
    return np.stack([first, second, third]).astype(np.int64), (h ^ (h >> np.uint64(32))).astype(np.uint8)


def build_filter(keys: np.ndarray) -> bytes:
    """A binary fuse filter of distinct 64-bit keys: a header of three integers, then a byte for each place."""
    n = len(keys)
    segment = 1 << min(18, max(2, int(math.log(max(n, 2)) / math.log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    segments = max(1, math.ceil(n * factor / segment) - 2)
    seed = 0
    while True:
        places, prints = _places(keys, seed, segment, segments)
        size = segment * (segments + 2)
        count = np.bincount(places.ravel(), minlength=size)
        held = np.zeros(size, np.int64)  # exclusive or of the keys at a place
        np.bitwise_xor.at(held, places.ravel(), np.tile(np.arange(n), 3))
        left, rounds, single = n, [], np.flatnonzero(count == 1)
        while len(single):  # take away keys that are alone at a place, all at once
            taken, at = np.unique(held[single], return_index=True)
            rounds.append((taken, single[at]))
            left -= len(taken)
            gone = places[:, taken].ravel()
            np.subtract.at(count, gone, 1)
            np.bitwise_xor.at(held, gone, np.tile(taken, 3))
            gone = np.unique(gone)
            single = gone[count[gone] == 1]
        if not left:
            break
        seed += 1
    table = np.zeros(size, np.uint8)
    for taken, at in reversed(rounds):
        table[at] = prints[taken] ^ np.bitwise_xor.reduce(table[places[:, taken]], axis=0)
    return np.array([seed, segment, segments], "<i8").tobytes() + table.tobytes()


def maybe_in(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """False only for keys that the filter was not built from."""
    seed, segment, segments = np.frombuffer(filter_bytes, "<i8", 3).tolist()
    places, prints = _places(keys, seed, segment, segments)
    return np.bitwise_xor.reduce(np.frombuffer(filter_bytes, np.uint8, offset=24)[places], axis=0) == prints


def digest_rows(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``digest`` (SHA-256 of the whole text, hexadecimal; a missing text counts as empty)."""
    return docs.select(F.col(key).alias("doc_id"), F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")), 256).alias("digest"))


def group_copies(digests: DataFrame) -> DataFrame:
    """One row for each distinct text: ``digest``, ``copies``, ``last`` (largest doc_id)."""
    return digests.groupBy("digest").agg(F.count("*").alias("copies"), F.max("doc_id").alias("last"))


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    return groups.select("digest", F.xxhash64("digest").alias("key")).withColumn("bucket", F.pmod("key", F.lit(buckets)))


def build_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """``bucket`` and ``filter`` for the digests of a snapshot."""

    def build(table: pa.Table) -> pa.Table:
        keys = np.unique(table.column("key").to_numpy().view(np.uint64))
        return pa.table({"bucket": table.column("bucket").slice(0, 1), "filter": pa.array([build_filter(keys)], pa.binary())})

    return _bucketed(groups, buckets).groupBy("bucket").applyInArrow(build, "bucket long, filter binary")


def screen(groups: DataFrame, filters: DataFrame, bucket_texts: int) -> DataFrame:
    """The ``digest`` of each new text that a snapshot may hold; at most about ``bucket_texts`` texts meet a filter at a time."""
    buckets = filters.agg(F.max("buckets")).first()[0] or 1
    parts = 1 + groups.count() // (buckets * bucket_texts)

    def look(new: pa.Table, known: pa.Table) -> pa.Table:
        if not len(known) or not len(new):
            return new.select(["digest"]).slice(0, 0)
        return new.select(["digest"]).filter(pa.array(maybe_in(known.column("filter")[0].as_py(), new.column("key").to_numpy().view(np.uint64))))

    texts = _bucketed(groups, buckets).withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)))
    copied = filters.select("bucket", "filter", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))
    return texts.groupBy("bucket", "part").cogroup(copied.groupBy("bucket", "part")).applyInArrow(look, "digest string")


def prepare_snapshot(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", bucket_texts: int = 250_000) -> str:
    """Write the digests and filters of an immutable table to the new folder ``path``, for any number of ``find_copies``."""
    spark = docs.sparkSession
    digest_rows(docs, key, text).write.parquet(f"{path}/rows")
    group_copies(spark.read.parquet(f"{path}/rows")).write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")
    buckets = max(groups.count() // bucket_texts, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    build_filters(groups, buckets).withColumn("buckets", F.lit(buckets)).write.parquet(f"{path}/filters")
    return path


def find_copies(
    snapshot: DataFrame, batch: DataFrame, key: str = "doc_id", text: str = "text", prepared: str | None = None, bucket_texts: int = 250_000
) -> DataFrame:
    """All rows of both tables: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are copies when they are identical as they are; a missing text counts as empty. Of equal
    texts the row with the largest id is kept, whichever table it is in. Of repeated rows with that id
    one is kept. Rows without an id are kept only when no copy has one. Other columns are not read.
    ``prepared`` is the folder that ``prepare_snapshot`` wrote for this snapshot; without it, the
    snapshot is prepared for this call alone.
    """
    spark = batch.sparkSession
    root = work_dir(spark, "exact_copies")
    prepared = prepared or prepare_snapshot(snapshot, f"{root}/snapshot", key, text, bucket_texts)
    digest_rows(batch, key, text).write.parquet(f"{root}/rows")
    group_copies(spark.read.parquet(f"{root}/rows")).write.parquet(f"{root}/groups")
    old, new = (spark.read.parquet(f"{folder}/groups") for folder in (prepared, root))
    maybe = screen(new, spark.read.parquet(f"{prepared}/filters"), bucket_texts)
    known = old.select("digest", F.col("copies").alias("old_copies"), F.col("last").alias("old_last"))
    new.join(maybe, "digest", "left_semi").join(known, "digest").write.parquet(f"{root}/matches")
    matches = spark.read.parquet(f"{root}/matches")
    # One text of either side for each match, brought together by id at every size; texts that differ in spite of equal digests stay apart.
    texts = [part.select(F.col(key).alias("id"), F.col(text).alias("value")) for part in (snapshot, batch)]
    same_digest = F.sha2(F.coalesce("value", F.lit("")), 256) == F.col("digest")  # an id may have several texts
    sides = [matches.select("digest", F.col(c).alias("id")).hint("merge").join(t, "id").where(same_digest).select("digest", "value") for c, t in zip(("old_last", "last"), texts, strict=True)]
    differ = sides[0].union(sides[1]).groupBy("digest").agg((F.min(F.coalesce("value", F.lit(""))) != F.max(F.coalesce("value", F.lit("")))).alias("differ")).filter("differ")
    same = matches.join(differ, "digest", "left_anti").select(
        "digest", (F.col("copies") + F.col("old_copies")).alias("all_copies"), F.greatest("last", "old_last").alias("all_last")
    )

    def both(name: str) -> DataFrame:
        sides = [spark.read.parquet(f"{folder}/{name}").withColumn("part", F.lit(part)) for part, folder in enumerate((prepared, root))]
        return sides[0].union(sides[1])

    groups = both("groups").join(same, "digest", "left").select(
        "part", "digest", F.coalesce("all_last", "last").alias("keep_id"), F.coalesce("all_copies", "copies").alias("group_size")
    )
    rows = both("rows").join(groups, ["part", "digest"])
    repeat = F.row_number().over(Window.partitionBy("digest", "doc_id").orderBy("part"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)
    return rows.withColumn("repeat", repeat).select("doc_id", "keep_id", "group_size", kept.alias("kept"), F.col("digest").alias("text_sha256"))


def halves(docs: DataFrame, key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """The older and the newer half of a table by its ids; rows without an id are new."""
    middle = docs.agg(F.percentile_approx(key, 0.5)).first()[0]
    old = F.coalesce(F.col(key) <= F.lit(middle), F.lit(False))
    return docs.filter(old), docs.filter(~old)


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts (see ``find_copies``), with all its columns."""
    spark = docs.sparkSession
    path = work_dir(spark, "exact_rows")
    find_copies(*halves(docs, key), key, text).select(F.col("doc_id").alias("id"), "kept", "text_sha256").write.parquet(path)
    copies = spark.read.parquet(path)
    ids = copies.groupBy("id").agg(F.count("*").alias("rows"), F.count_if("kept").alias("kept"))
    dropped = ids.filter("kept < rows").select("id")
    rest = docs.join(dropped, docs[key].eqNullSafe(dropped["id"]), "left_anti")
    # Where an id has both kept and dropped rows, its text decides, and one of its equal rows stays.
    repeated = ids.filter("kept > 0 and kept < rows").select("id")
    if repeated.isEmpty():
        return rest
    wanted = copies.filter("kept").alias("c").join(repeated.alias("r"), F.expr("c.id <=> r.id"), "left_semi").select("c.id", "text_sha256")
    same = docs[key].eqNullSafe(wanted["id"]) & (F.sha2(F.coalesce(docs[text], F.lit("")), 256) == wanted["text_sha256"])
    return rest.unionByName(docs.join(wanted, same, "left_semi").dropDuplicates([key, text]))
