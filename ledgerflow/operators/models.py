"""Models over account features: standardisation, an isolation forest and a boosted-tree classifier.

The isolation forest (Liu, Ting and Zhou, 2008) is fitted on executors: every tree draws its
sample by a hash of the seed, the tree number and the account, so the sample does not depend on
partitioning. Trees are grown by ``applyInPandas`` per tree (each group holds a few hundred rows),
the fitted forest is a bounded model (at most ``trees * (2 * sample - 1)`` nodes) that is
broadcast, and scoring runs batch by batch in ``mapInPandas``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators.profile import exact_quantiles

EULER_GAMMA = 0.5772156649015329
NODE_SCHEMA = (
    "tree int, node int, feature int, threshold double, left int, right int, size int, depth int"
)


def standardize(spark: SparkSession, features: DataFrame, cols, key: str = "account_id") -> DataFrame:
    """Fill nulls with 0, centre and divide by the population deviation; a constant column gives 0.

    Means and deviations are one aggregate row of scalars, applied as literals.
    """
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols]
    aggs = []
    for c, f in zip(cols, filled):
        aggs += [F.avg(f).alias(f"m_{c}"), F.stddev_pop(f).alias(f"s_{c}")]
    row = features.agg(*aggs).collect()[0]
    out = []
    for c, f in zip(cols, filled):
        mean, std = row[f"m_{c}"], row[f"s_{c}"]
        if mean is None or not std:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((f - F.lit(mean)) / F.lit(std)).alias(c))
    return features.select(key, *out)


def average_path(m: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of ``m`` points."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1) + EULER_GAMMA) - 2.0 * (m - 1) / m


def _grow_tree(x: np.ndarray, rng: np.random.Generator, limit: int, tree: int):
    nodes = []

    def build(rows: np.ndarray, depth: int) -> int:
        idx = len(nodes)
        nodes.append(None)
        m = len(rows)
        if depth >= limit or m <= 1:
            nodes[idx] = (tree, idx, -1, 0.0, -1, -1, m, depth)
            return idx
        lo, hi = rows.min(axis=0), rows.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            nodes[idx] = (tree, idx, -1, 0.0, -1, -1, m, depth)
            return idx
        q = int(usable[rng.integers(usable.size)])
        p = float(rng.uniform(lo[q], hi[q]))
        mask = rows[:, q] < p
        left = build(rows[mask], depth + 1)
        right = build(rows[~mask], depth + 1)
        nodes[idx] = (tree, idx, q, p, left, right, m, depth)
        return idx

    build(x, 0)
    return nodes


def fit_isolation_forest(
    features: DataFrame, cols, key: str = "account_id", trees: int = 100, sample: int = 256, seed: int = 42
) -> DataFrame:
    """Fit the forest on executors; returns its nodes (one row per node, bounded by trees * 511)."""
    n = features.count()
    psi = min(sample, n)
    limit = max(1, math.ceil(math.log2(max(psi, 2))))
    # A hash below ``share`` pre-selects about three times the sample per tree before ranking.
    share = 1.0 if n == 0 else min(1.0, 3.0 * psi / n + 64.0 / max(n, 1))

    def u(tree):
        return (F.xxhash64(F.lit(seed), tree, F.col(key)).cast("double") / F.lit(2.0**64)) + F.lit(0.5)

    def draws(s: float) -> DataFrame:
        # A row is copied only for the trees that draw it.
        drawn = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda tree: u(tree) < F.lit(s))
        return features.select(key, *cols, F.explode(drawn).alias("tree")).withColumn("_u", u(F.col("tree")))

    picked = draws(share)
    if share < 1.0:
        short = picked.groupBy("tree").count().where(F.col("count") < psi).limit(1).count()
        if short:
            picked = draws(1.0)
    w = Window.partitionBy("tree").orderBy("_u", key)
    picked = picked.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= psi)
    col_list = list(cols)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_u", key])
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        x = pdf[col_list].to_numpy(dtype=float)
        nodes = _grow_tree(x, rng, limit, tree)
        return pd.DataFrame(nodes, columns=["tree", "node", "feature", "threshold", "left", "right", "size", "depth"])

    return picked.groupBy("tree").applyInPandas(fit, NODE_SCHEMA)


def score_isolation_forest(
    spark: SparkSession, features: DataFrame, forest_rows, cols, key: str = "account_id", sample_size: int = 256
) -> DataFrame:
    """``iso_score = -2 ** (-mean path length / c(sample))`` for every row; lower is more unusual."""
    by_tree: dict[int, dict] = {}
    for r in forest_rows:
        by_tree.setdefault(r["tree"], []).append(r)
    packed = []
    for t, rows in sorted(by_tree.items()):
        rows = sorted(rows, key=lambda r: r["node"])
        packed.append(
            (
                np.array([r["feature"] for r in rows], dtype=np.int64),
                np.array([r["threshold"] for r in rows], dtype=float),
                np.array([r["left"] for r in rows], dtype=np.int64),
                np.array([r["right"] for r in rows], dtype=np.int64),
                np.array([r["depth"] + average_path(r["size"]) for r in rows], dtype=float),
            )
        )
    model = spark.sparkContext.broadcast(packed)
    norm = average_path(sample_size)
    col_list = list(cols)

    def score(batches):
        trees_ = model.value
        for pdf in batches:
            x = pdf[col_list].to_numpy(dtype=float)
            total = np.zeros(len(pdf))
            for feat, thr, left, right, leaf_len in trees_:
                node = np.zeros(len(pdf), dtype=np.int64)
                active = feat[node] >= 0
                while active.any():
                    f = feat[node[active]]
                    go_left = x[np.flatnonzero(active), f] < thr[node[active]]
                    node[active] = np.where(go_left, left[node[active]], right[node[active]])
                    active = feat[node] >= 0
                total += leaf_len[node]
            mean = total / max(len(trees_), 1)
            out = pd.DataFrame({key: pdf[key].to_numpy()})
            out["iso_score"] = -np.power(2.0, -mean / norm) if norm > 0 else -0.5
            yield out

    return features.select(key, *col_list).mapInPandas(score, f"{key} string, iso_score double")


def flag_anomalies(scores: DataFrame, contamination: float = 0.1) -> tuple[DataFrame, float]:
    """``iso_anomaly`` is -1 below the ``contamination`` quantile of all scores, otherwise 1."""
    cut = exact_quantiles(scores, "iso_score", [contamination])[0]
    if cut is None:
        return scores.withColumn("iso_anomaly", F.lit(1)), float("nan")
    flagged = scores.withColumn(
        "iso_anomaly", F.when(F.col("iso_score") < F.lit(cut), F.lit(-1)).otherwise(F.lit(1)).cast("int")
    )
    return flagged, cut


def hash_fraction(col: str, seed: int = 7):
    """A uniform number in [0, 1) from a hash of one column: stable across reruns and partitionings."""
    return F.xxhash64(F.lit(seed), F.col(col)).cast("double") / F.lit(2.0**64) + F.lit(0.5)


def spread_rows(rows: DataFrame, count: int, key: str, most: int = 250_000) -> DataFrame:
    """``rows`` in partitions of about ``most`` rows; left as they are when ``count`` rows already have as many partitions."""
    parts = math.ceil(count / most)
    return rows.repartition(parts, key) if parts > rows.rdd.getNumPartitions() else rows


def train_classifier(train: DataFrame, numeric_cols, categorical_cols, label: str = "label", seed: int = 42, key: str = "transaction_id"):
    """A boosted-tree pipeline: index categories, assemble a vector and fit ``GBTClassifier``.

    Each round of boosting reads whole partitions of unpacked rows, so the size of these is bounded;
    ``key`` deals the rows of a larger table over more of them.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import StringIndexer, VectorAssembler

    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in categorical_cols
    ]
    assembler = VectorAssembler(
        inputCols=list(numeric_cols) + [f"{c}_idx" for c in categorical_cols], outputCol="features",
        handleInvalid="keep",
    )
    # A split needs a bin for each category, and one for unseen values.
    count, *distinct = train.agg(F.count(F.lit(1)), *[F.count_distinct(c) for c in categorical_cols]).first()
    categories = max([0, *distinct])
    gbt = GBTClassifier(labelCol=label, featuresCol="features", maxIter=20, maxDepth=5, seed=seed, maxBins=max(32, categories + 2))
    return Pipeline(stages=[*indexers, assembler, gbt]).fit(spread_rows(train, count, key))
