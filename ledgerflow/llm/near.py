"""Near duplicates by the weighted Jaccard similarity of their word shingles, with BagMinHash signatures.

A text is a multiset of its runs of five words. Two texts are near duplicates when the smaller counts
of all shingles make up at least 0.8 of the larger counts. A signature has a slot for each of many
Poisson processes over (shingle, weight level); two texts share a slot's first point with exactly
their similarity. Points are generated in order of time for all levels together, and a text stops
when every slot holds an earlier one, so the cost grows with words plus slots, not with their product.

Texts whose signatures agree in a band are candidates. Each band's bucket is first compared with one
of its texts only; what then is still apart is compared with the whole bucket, first by their
signatures, then by their texts. So a group of n copies costs about n comparisons of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.llm.words import Texts, groups, mix, text_groups
from ledgerflow.operators.components import connected_components
from ledgerflow.session import work_dir

SHINGLE, SIMILARITY = 5, 0.8
#: A pair with the least similarity shares a band with a probability of 0.9998.
BANDS, BAND_SLOTS = 36, 7
SLOTS = BANDS * BAND_SLOTS
#: A pair with the least similarity agrees in so many slots, with a probability of 0.9999.
LEAST_AGREEING = 178
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of all texts: the index of the text, a 64-bit hash, and how often the text has it.

    Case is ignored. A text of fewer than SHINGLE words is one shingle; one without words has none.
    """
    words = Texts([(t or "").lower() for t in texts]).words()
    hashes, firsts = words.runs(SHINGLE)
    text = words.text[firsts]
    sizes = np.diff(words.offsets)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    if len(short):
        own = np.zeros(len(short), np.uint64)
        for k in range(SHINGLE - 1):
            there = sizes[short] > k
            own[there] = mix(own[there] * _GOLDEN + words.hashes[words.offsets[short[there]] + k])
        text, hashes = np.append(text, short), np.append(hashes, own)
    codes, _ = pd.factorize(hashes ^ mix(text.astype(np.uint64) + _GOLDEN))
    counts = np.bincount(codes)
    first = np.empty(len(counts), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return text[first], hashes[first], counts


def signatures(text: np.ndarray, hashes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """A row of SLOTS integers for each of ``size`` texts: for each slot the first point of its process.

    The weight levels of a shingle, one for each time that it occurs, are taken in blocks that double
    (1, 1, 2, 4, ...). A block is one process with a rate of its levels; a point belongs to one level
    and counts only for texts in which the shingle occurs that often.
    """
    streams = [(text, hashes, np.ones(len(text)), np.zeros(len(text)), counts)]
    low = 1
    while (more := np.flatnonzero(counts > low)).size:
        streams.append((text[more], hashes[more] ^ mix(np.full(1, low, np.uint64)), np.full(len(more), float(low)), np.full(len(more), float(low)), counts[more]))
        low *= 2
    text, seed, rate, base, counts = (np.concatenate(x) for x in zip(*streams, strict=True))
    time = np.zeros(len(text))
    first, point = np.full(size * SLOTS, np.inf), np.zeros(size * SLOTS, np.uint64)
    number, steps = 0, 1
    while len(text):
        last = first.reshape(size, SLOTS).max(axis=1)
        for _ in range(steps):
            number += 1
            draw = mix(seed + np.uint64(number * int(_GOLDEN) % 2**64))
            time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53) / rate
            other = mix(draw)
            slot = text * SLOTS + ((other >> np.uint64(40)) % np.uint64(SLOTS)).astype(np.int64)
            level = base + (other & np.uint64(0xFFFFFF)).astype(np.float64) / 2**24 * rate
            use = np.flatnonzero((level < counts) & (time < first[slot]))
            # Later points first, so that the earliest of a slot is written last.
            use = use[np.argsort(-time[use], kind="stable")]
            first[slot[use]], point[slot[use]] = time[use], draw[use]
        last = first.reshape(size, SLOTS).max(axis=1)
        left = np.flatnonzero(time < last[text])
        text, seed, rate, base, counts, time = (x[left] for x in (text, seed, rate, base, counts, time))
        steps = min(2 * steps, 64)
    return point.reshape(size, SLOTS)


def sketch(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``doc_id``, ``content`` (a hash of the shingles and their counts; null without words), ``n`` shingles and ``bands``.

    A band is one integer: seven bits of each of its slots, a byte apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in text_groups(batch.column(1)):
                size = end - start
                owner, hashes, counts = shingles(texts)
                total = np.bincount(owner, counts, size).astype(np.int64)
                content = np.zeros(size, np.uint64)
                np.add.at(content, owner, mix(hashes + counts.astype(np.uint64) * _GOLDEN))
                slots = signatures(owner, hashes, counts, size)
                short = (slots & np.uint64(127)).reshape(size, BANDS, BAND_SLOTS) << (np.uint64(8) * np.arange(BAND_SLOTS, dtype=np.uint64))
                bands = short.sum(axis=2, dtype=np.uint64).astype(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(size + 1) * BANDS, pa.int32()), pa.array(bands.ravel()))
                yield pa.record_batch([batch.column(0).slice(start, size), pa.array(mix(content).view(np.int64), mask=total == 0), pa.array(total), lists], ["doc_id", "content", "n", "bands"])

    schema = StructType.fromDDL("doc_id long, content long, n long, bands array<long>")
    return docs.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(run, schema)


def agreeing(left: str, right: str) -> str:
    """SQL for the number of slots that agree in two columns of bands."""
    # Adding 127 to a byte sets its highest bit unless the byte is 0.
    differ = [f"bit_count((({left}[{i}] ^ {right}[{i}]) + {0x7F7F7F7F7F7F7F}) & {0x80808080808080})" for i in range(BANDS)]
    return f"({SLOTS} - ({' + '.join(differ)}))"


def similarities(left: list[str | None], right: list[str | None]) -> np.ndarray:
    """The exact weighted Jaccard similarity of each pair of texts."""
    (a, ha, ca), (b, hb, cb) = shingles(left), shingles(right)
    codes, _ = pd.factorize(np.append(ha, hb) ^ mix(np.append(a, b).astype(np.uint64) + _GOLDEN))
    here, there = np.bincount(codes[: len(a)], ca, codes.max(initial=-1) + 1), np.bincount(codes[len(a) :], cb, codes.max(initial=-1) + 1)
    pair = np.zeros(len(here), np.int64)
    pair[codes] = np.append(a, b)
    both = np.bincount(pair, np.minimum(here, there), len(left))
    return both / np.maximum(np.bincount(pair, np.maximum(here, there), len(left)), 1)


def verify(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts (``content``, ``text``) are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            for start, end in groups(left, 500_000):
                alike = similarities(left[start:end], right[start:end]) >= similarity
                yield batch.select(["a", "b"]).slice(start, end - start).filter(pa.array(alike))

    first = pairs.join(texts.select(F.col("content").alias("a"), F.col("text").alias("text_a")), "a")
    both = first.join(texts.select(F.col("content").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``class_id`` (the smallest id of the row's class) and ``class_size`` of every row.

    A class holds the texts that chains of near duplicates link. Texts without words are classes of
    their own. Rows without an id join a class only through a text with the same shingles. Repeated
    rows stay and count.
    """
    spark = docs.sparkSession
    root = work_dir(spark, "near_copies")

    def kept(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    rows = kept("sketches", sketch(docs, key, text))
    # Texts with the same shingles are one node; its bands are those of any of them.
    nodes = kept("nodes", rows.filter("content is not null").groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("bands").alias("bands")))
    banded = nodes.select("content", "n", F.posexplode("bands").alias("band", "value")).select("content", "n", "band", F.xxhash64("band", "value").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    found = kept("found", banded.join(shared, "bucket"))
    # The pivot of a bucket is the text that shares most bands with others: for copies of one text, that text.
    ranks = found.groupBy("content").agg(F.sum("size").alias("rank"))
    pivots = found.join(ranks, "content").groupBy("bucket").agg(F.max(F.struct("rank", "content", "n")).alias("pivot"))
    members = kept("members", found.drop("size").join(pivots, "bucket"))
    fits = f"least(n, pivot.n) >= {similarity} * greatest(n, pivot.n)"
    pairs = kept("pairs", members.filter(f"content <> pivot.content and {fits}").select(F.col("content").alias("a"), F.col("pivot.content").alias("b")).distinct())
    wanted = nodes.join(ranks, "content", "left_semi").select("content", "doc_id")
    texts = kept("texts", docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).hint("merge").join(wanted, "doc_id").select("content", "text"))
    links = kept("links", verify(pairs, texts, similarity))
    classes = kept("classes", connected_components(links))
    # Members that are not in their pivot's class may still be near copies of others in the bucket.
    classed = members.join(classes.withColumnRenamed("id", "content"), "content", "left").withColumn("class", F.coalesce("component", "content"))
    pivots = classes.select(F.col("id").alias("pivot_id"), F.col("component").alias("pivot_class"))
    placed = kept("placed", classed.withColumn("pivot_id", F.col("pivot.content")).join(pivots, "pivot_id", "left").select(
        "bucket", "band", "content", "n", "class", F.coalesce("pivot_class", "pivot_id").alias("pivot_class"), "pivot_id"))
    marked = placed.join(nodes.select("content", "bands"), "content")
    apart = marked.filter("class <> pivot_class").select("bucket", *[F.col(c).alias(f"{c}_a") for c in ("content", "n", "class", "bands")])
    # Two outsiders meet once; an outsider and a member of the pivot's class meet once, but for the pivot itself.
    once = "class <> class_a and content <> pivot_id and (class = pivot_class or content_a < content)"
    # A pair that shares several bands meets in the first of them.
    first = "case " + " ".join(f"when bands[{i}] = bands_a[{i}] then {i}" for i in range(BANDS)) + " end"
    close = f"least(n, n_a) >= {similarity} * greatest(n, n_a) and band = {first} and {agreeing('bands', 'bands_a')} >= {LEAST_AGREEING}"
    met = apart.withColumnRenamed("bucket", "bucket_a").join(marked, F.expr(f"bucket = bucket_a and {once} and {close}"))
    rest = kept("rest", met.select(F.col("content_a").alias("a"), F.col("content").alias("b")).distinct())
    more = kept("more_links", verify(rest, texts, similarity))
    final = kept("final", connected_components(links.union(more)))
    labelled = rows.select("doc_id", "content").join(final.withColumnRenamed("id", "content"), "content", "left").withColumn("class", F.coalesce("component", "content"))
    worded = labelled.filter("class is not null")
    sizes = worded.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    alone = labelled.filter("class is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"))
    return worded.join(sizes, "class").select("doc_id", "class_id", "class_size").union(alone)


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs``, with all its columns, with the row of the smallest id of each class (see ``near_copies``).

    Rows that share that id all stay, as do rows without an id unless their shingles have one.
    """
    path = work_dir(docs.sparkSession, "near_rows")
    near_copies(docs, key, text).filter("not (doc_id <=> class_id)").select(F.col("doc_id").alias("copy_id")).distinct().write.parquet(path)
    copies = docs.sparkSession.read.parquet(path)
    return docs.join(copies, docs[key].eqNullSafe(copies["copy_id"]), "left_anti")
