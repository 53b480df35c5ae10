"""What each filter of a chain removes, in every order of the chain.

A document is reduced to the set of filters that it fails. Sets are counted per part of the corpus
with Spark, which leaves at most 2 ** filters rows a part. For these, the step that removes a
document is a product of two matrices in which addition takes the place of multiplication and the
minimum that of the sum: ``masks`` holds 0 where a set has a filter and infinity elsewhere, and
``positions`` the step of each filter in each order. All figures follow from that step.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import Texts, text_groups
from ledgerflow.session import work_dir

FILTERS = "ABCDE"
#: The filter that a copy of an earlier text fails; it alone needs more than the text itself.
COPY = 1 << FILTERS.index("E")
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = "#$%&*|"
NEVER = 99
COUNTS = ["n", "good", "toxic"]


def own_fails(texts: list[str | None]) -> np.ndarray:
    """For each text the filters A to D that it fails, as bits.

    A: fewer than 200 words. B: less than half of the words are distinct. C: more than 3 % of the
    characters are capitals A to Z. D: one of the characters of SYMBOLS.
    """
    joined = Texts(texts)
    words = joined.words()
    n_words, n_chars, size = np.diff(words.offsets), np.diff(joined.bounds), len(joined)
    _, _, codes = words.distinct()
    distinct = np.bincount(np.unique(words.text * (codes.max(initial=0) + 1) + codes) // (codes.max(initial=0) + 1), minlength=size)

    def holding(chars: str) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(joined.among(chars)))[joined.bounds])

    fails = [n_words < 200, 100 * distinct < 50 * n_words, 100 * holding(CAPITALS) > 3 * n_chars, holding(SYMBOLS) > 0]
    return sum(f.astype(np.int32) << i for i, f in enumerate(fails))


def count_fails(docs: DataFrame, labels: DataFrame, part: str = "lang", key: str = "doc_id", text: str = "text") -> DataFrame:
    """``part``, ``fails`` (the set of failed filters as bits) and the documents with it: ``n``, ``good`` and ``toxic`` ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in text_groups(batch.column("text")):
                own = batch.slice(start, end - start)
                yield pa.record_batch([own["id"], own["part"], own["digest"], pa.array(own_fails(texts), pa.int32())], ["id", "part", "digest", "fails"])

    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(content, 256)).alias("digest"), content.alias("text")
    )
    id_type = docs.schema[key].dataType.simpleString()
    masked = rows.mapInArrow(run, f"id {id_type}, part string, digest binary, fails int")
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    path = work_dir(docs.sparkSession, "failed_filters")
    masked.join(marks, "id", "left").select("id", "part", "digest", "fails", F.lit(1).cast("long").alias("n"), *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS[1:]]).write.parquet(path)
    known = docs.sparkSession.read.parquet(path)
    # Every row of a text counts as a copy at first; then its first row is taken out again and
    # counted as the original. So equal texts are summed before they are shuffled, however many there are.
    every = F.struct("part", (F.col("fails") + COPY).alias("fails"), *COUNTS)
    firsts = known.groupBy("digest").agg(
        F.min(F.struct("id", "part", "fails", *COUNTS)).alias("first")
    ).select(F.explode(F.array(
        F.struct("first.part", "first.fails", *[F.col(f"first.{c}").alias(c) for c in COUNTS]),
        F.struct("first.part", (F.col("first.fails") + COPY).alias("fails"), *[(-F.col(f"first.{c}")).alias(c) for c in COUNTS]),
    )).alias("row"))
    both = known.select(every.alias("row")).union(firsts).select("row.*")
    return both.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in COUNTS])


def removal_steps(n_filters: int) -> tuple[np.ndarray, np.ndarray]:
    """For each order the step of each filter, and for each set of failed filters and each order the step that removes it."""
    orders = np.array(list(permutations(range(n_filters))))
    positions = np.argsort(orders, axis=1) + 1
    sets = np.arange(1 << n_filters)[:, None] >> np.arange(n_filters) & 1
    masks = np.where(sets == 1, 0, NEVER)
    return positions, (masks[:, None, :] + positions[None, :, :]).min(axis=2)


def audit_part(fails: np.ndarray, counts: np.ndarray, filters: str = FILTERS) -> pd.DataFrame:
    """The rows of one part, from its sets of failed filters and their ``COUNTS``."""
    size = len(filters)
    positions, removal = removal_steps(size)
    held = np.zeros((1 << size, len(COUNTS)), np.int64)
    np.add.at(held, fails, counts)
    # Scatter the documents of each set to (order, step); what no filter removes goes to an extra step.
    removed = np.zeros((len(positions), size + 1, len(COUNTS)), np.int64)
    order = np.broadcast_to(np.arange(len(positions)), removal.shape)
    np.add.at(removed, (order, np.minimum(removal, size + 1) - 1), held[:, None, :])
    removed = removed[:, :size]
    at = np.argsort(positions, axis=1)  # the filter of each step
    failing = np.array([held[np.arange(1 << size) >> f & 1 == 1, 0].sum() for f in range(size)])
    shares = np.array([removed[np.arange(len(positions)), positions[:, f] - 1, 0].sum() for f in range(size)])
    return pd.DataFrame({
        "filter_order": np.repeat(["".join(filters[f] for f in row) for row in at], size),
        "step": np.tile(np.arange(1, size + 1), len(at)),
        "kept": (held[:, 0].sum() - removed[:, :, 0].cumsum(axis=1)).ravel(),
        "removed": removed[:, :, 0].ravel(),
        "redundant": (failing[at] - removed[:, :, 0]).ravel(),
        "unique_fails": held[1 << at, 0].ravel(),
        "good_lost": removed[:, :, 1].ravel(),
        "toxic_lost": removed[:, :, 2].ravel(),
        "shapley": shares[at].ravel(),
    })


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang", key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each ``part``, each order of the filters and each ``step``: documents ``kept`` and ``removed``, and who they are.

    ``redundant`` documents fail the step's filter but went earlier; ``unique_fails`` fail no other
    filter; ``good_lost`` and ``toxic_lost`` are removed ones with these labels; ``shapley`` sums what the
    filter removes over all orders. A missing part is the part ``''``; a missing text is an empty one.
    Of equal texts, all but the row with the smallest id are copies; a missing id is the smallest.
    Documents without a label have neither. No documents: no rows.
    """
    columns = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        audit = audit_part(rows["fails"].to_numpy(), rows[COUNTS].to_numpy())
        audit.insert(0, "part", rows["part"].iloc[0])
        return audit

    # A group has one row for each set of filters, however large the part is.
    return count_fails(docs, labels, part, key, text).groupBy("part").applyInPandas(run, columns)
