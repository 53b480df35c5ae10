"""The transfer graph: vertices, edges, weighted pairs, PageRank and path searches.

Path searches (money loops and layering chains) grow paths one transfer at a time with an
equi-join on the current account. Every level is written to the shared checkpoint folder, which
cuts the lineage and lets a lost executor recompute only the current level. Joins that follow time
are keyed by account and day, so one very busy account is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.timefields import MICROS_PER_DAY, MICROS_PER_HOUR
from ledgerflow.session import work_dir


def account_universe(transfers: DataFrame) -> DataFrame:
    """Distinct accounts that send or receive a transfer."""
    return (
        transfers.select(F.col("account_id"))
        .union(transfers.select(F.col("counterparty_account_id").alias("account_id")))
        .distinct()
    )


def graph_edges(transfers: DataFrame) -> DataFrame:
    """One directed edge per transfer; an absent suspicion label counts as false."""
    return transfers.select(
        F.col("account_id").alias("src"),
        F.col("counterparty_account_id").alias("dst"),
        "transaction_id",
        "amount",
        "transaction_date",
        F.coalesce(F.col("is_suspicious"), F.lit(False)).alias("is_suspicious"),
    )


def graph_vertices(transfers: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Every endpoint; customer name and risk level only for accounts that send a transfer."""
    senders = transfers.select("account_id").distinct()
    owners = accounts.select("account_id", "customer_id").join(
        customers.select("customer_id", "customer_name", "risk_level"), "customer_id"
    )
    named = senders.join(owners, "account_id").select("account_id", "customer_name", "risk_level")
    return account_universe(transfers).join(named, "account_id", "left")


def vertices_from_edges(edges: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """``graph_vertices`` computed from an edge table (``src``, ``dst``) instead of the payments."""
    as_transfers = edges.select(F.col("src").alias("account_id"), F.col("dst").alias("counterparty_account_id"))
    return graph_vertices(as_transfers, accounts, customers)


def weighted_edges(edges: DataFrame) -> DataFrame:
    """Total amount and number of transfers per ordered pair."""
    return edges.groupBy("src", "dst").agg(
        F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("tx_count")
    )


def pagerank(
    spark: SparkSession, weighted: DataFrame, damping: float = 0.85, max_iter: int = 100, tol: float = 1e-6,
    checkpoint_every: int = 5, pairs_per_part: int = 1_000_000,
) -> DataFrame:
    """Amount-weighted PageRank with dangling rank spread evenly (Page et al., 1999).

    ``r'(v) = (1 - d) / N + d * (sum_u r(u) w(u, v) / out(u) + D / N)`` from ``r = 1 / N`` until the
    L1 change is below ``N * tol`` or ``max_iter`` rounds. Each round is one join of the ranks with
    the normalised edges and one aggregation by vertex; only two scalars (the change and the
    dangling rank) reach the driver per round. Ranks are checkpointed every few rounds, so
    lineage stays short and a lost executor recomputes at most a few rounds. The edges of an account
    with more than ``pairs_per_part`` receivers are split over several parts, each of which meets
    its own copy of the account's rank.
    """
    w = weighted.select("src", "dst", F.col("total_amount").cast("double").alias("w"))
    out_w = w.groupBy("src").agg(F.sum("w").alias("out"), F.ceil(F.count(F.lit(1)) / pairs_per_part).alias("parts"))
    part = F.pmod(F.xxhash64("dst"), F.col("parts")).alias("part")
    probs = w.join(out_w, "src").select("src", part, "dst", (F.col("w") / F.col("out")).alias("p"))
    probs = probs.repartition("src", "part").persist()
    verts = (
        w.select(F.col("src").alias("id")).union(w.select(F.col("dst").alias("id"))).distinct()
        .join(out_w.select(F.col("src").alias("id"), "parts"), "id", "left")
        .select("id", F.coalesce("parts", F.lit(0)).alias("parts"))
    ).persist()
    n = verts.count()
    if n == 0:
        return spark.createDataFrame([], "account_id string, pagerank double")
    ranks = verts.select("id", "parts", F.lit(1.0 / n).alias("r")).checkpoint()
    cached = None
    lost = F.sum(F.when(F.col("parts") == 0, F.col("r")).otherwise(0.0))
    dangling = ranks.agg(lost).collect()[0][0] or 0.0
    base = (1.0 - damping) / n
    for i in range(max_iter):
        # Contributions along edges and each vertex's own row meet in one aggregation by vertex,
        # so a round is one join (ranks with edges) and one shuffle.
        senders = ranks.where("parts > 0").select("id", "r", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("copy"))
        contrib = senders.join(probs, (senders.id == probs.src) & (senders["copy"] == probs.part)).select(
            F.col("dst").alias("id"),
            (F.col("r") * F.col("p")).alias("c"),
            F.lit(None).cast("long").alias("parts"),
            F.lit(None).cast("double").alias("_old"),
        )
        own = ranks.select("id", F.lit(0.0).alias("c"), "parts", F.col("r").alias("_old"))
        new = (
            contrib.unionByName(own)
            .groupBy("id")
            .agg(F.sum("c").alias("c"), F.max("parts").alias("parts"), F.max("_old").alias("_old"))
            .select(
                "id",
                "parts",
                "_old",
                (F.lit(base) + F.lit(damping) * (F.col("c") + F.lit(dangling / n))).alias("r"),
            )
        )
        new = new.checkpoint() if (i + 1) % checkpoint_every == 0 else new.persist()
        delta, dangling = new.agg(
            F.sum(F.abs(F.col("r") - F.col("_old"))), lost
        ).collect()[0]
        dangling = dangling or 0.0
        ranks = new.drop("_old")
        if cached is not None:
            cached.unpersist()
        cached = new
        if delta < n * tol:
            break
    ranks = ranks.checkpoint()
    if cached is not None:
        cached.unpersist()
    probs.unpersist()
    verts.unpersist()
    return ranks.select(F.col("id").alias("account_id"), F.col("r").alias("pagerank"))


def top_by(df: DataFrame, score: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest ``score`` (ties by ``key``), numbered 1..k."""
    top = df.orderBy(F.col(score).desc(), F.col(key).asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col(score).desc(), F.col(key).asc())).cast("int").alias("rank"), "*"
    )


def _materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.parquet(path)


def _rotate(arr: str, pos: F.Column, n: F.Column) -> F.Column:
    return F.concat(F.slice(F.col(arr), pos, n - pos + F.lit(1)), F.slice(F.col(arr), F.lit(1), pos - F.lit(1)))


def heaviest_walks(pairs: DataFrame, hops: int) -> DataFrame:
    """Per sending account the highest total of a walk of at most 1, 2, .. ``hops`` transfers that starts there.

    ``pairs`` holds the largest ``amount`` per ``src`` and ``dst``. A walk is a first transfer and the
    best shorter walk from its receiver, so every length takes one join and one aggregation.
    """
    walks = pairs.groupBy(F.col("src").alias("account")).agg(F.array(F.max("amount")).alias("heaviest"))
    for known in range(1, hops):
        onward = [F.max(F.col("amount") + F.coalesce(F.col("heaviest")[i], F.lit(0.0))) for i in range(known)]
        walks = pairs.join(walks, pairs.dst == walks.account, "left").groupBy(F.col("src").alias("account")).agg(
            F.array(F.max("amount"), *onward).alias("heaviest")
        )
    return walks


def find_cycles(
    spark: SparkSession,
    edges: DataFrame,
    min_hops: int = 3,
    max_hops: int = 6,
    min_amount: float = 10_000,
    k: int = 20,
    seed_edges: int = 2_000,
    rotations: bool = False,
) -> DataFrame:
    """The ``k`` closed paths of ``min_hops``..``max_hops`` distinct transfers with the highest total.

    With ``rotations=True`` every rotation of a cycle is its own row, as a path query that may
    start anywhere returns them; the top ``k`` rows then come from at most ``k`` distinct cycles.

    Exact branch and bound. Every cycle is grown once, from its largest transfer (by amount, then
    smallest id), so all later transfers are smaller than the first. A lower bound ``L`` on the
    k-th best total comes from the cycles among the heaviest transfers (a hundredth of all, at least
    ``seed_edges``, doubled until ``k`` cycles are found; counts per range of amounts tell where they
    begin). A path is dropped when no remaining transfers, each at most its first, can reach ``L``:
    ``heaviest_walks`` tells how much can follow from its current account. ``L`` rises as cycles are
    found. Cycles are written starting at their smallest transaction id; ties rank by the id sequence.
    """
    e = edges.where(F.col("amount") > F.lit(min_amount)).select(
        F.col("transaction_id").alias("id"), "src", "dst", F.col("amount").alias("amount")
    )
    base = work_dir(spark, "find_cycles")
    e = _materialize(spark, e, f"{base}/transfers")
    pairs = e.groupBy("src", "dst").agg(F.max("amount").cast("double").alias("amount")).repartition("dst").persist()
    walks = heaviest_walks(pairs, max(1, max_hops - 1)).select(F.col("account").alias("dst"), F.col("heaviest").alias("dst_heaviest"))
    # No cycle enters an account that sends nothing.
    e = _materialize(spark, e.join(walks, "dst"), f"{base}/edges")
    pairs.unpersist()
    # Ranges of amounts that differ by a twentieth; their counts are a few hundred rows at most.
    size = F.floor(F.log("amount") * 20).cast("int")
    sizes = sorted(map(tuple, e.groupBy(size).agg(F.count(F.lit(1))).collect()), reverse=True)
    total_edges = sum(n for _, n in sizes)
    bound, m = 0.0, max(seed_edges, total_edges // 100)
    while True:
        held, least = 0, None
        for least, n in sizes:
            held += n
            if held >= m:
                break
        m = max(m, held)
        top = e.where(size >= F.lit(least)) if sizes else e
        found, best = _cycle_search(spark, top, base + f"/seed{m}", min_hops, max_hops, k, 0.0)
        if len(best) >= k or m >= total_edges:
            bound = best[-1] if len(best) >= k else 0.0
            break
        m *= 2
    if m < total_edges:
        found, _best = _cycle_search(spark, e, base + "/full", min_hops, max_hops, k, bound)
    n = F.size("ids")
    pos = F.array_position(F.col("ids"), F.array_min(F.col("ids"))).cast("int")
    rotated = found.select(
        _rotate("ids", pos, n).alias("transaction_ids"),
        _rotate("srcs", pos, n).alias("srcs"),
        _rotate("amts", pos, n).alias("amounts"),
        F.col("hops").cast("int").alias("hops"),
        F.col("total_amount").cast("decimal(28,2)").alias("total_amount"),
    )
    if rotations:
        shift = F.explode(F.sequence(F.lit(1), F.col("hops"))).alias("_p")
        rotated = rotated.select("*", shift).select(
            _rotate("transaction_ids", F.col("_p"), F.col("hops")).alias("transaction_ids"),
            _rotate("srcs", F.col("_p"), F.col("hops")).alias("srcs"),
            _rotate("amounts", F.col("_p"), F.col("hops")).alias("amounts"),
            "hops",
            "total_amount",
        )
    rotated = rotated.withColumn("accounts", F.concat(F.col("srcs"), F.array(F.col("srcs")[0])))
    top_k = rotated.orderBy(F.col("total_amount").desc(), F.col("transaction_ids").asc()).limit(k)
    w = Window.orderBy(F.col("total_amount").desc(), F.col("transaction_ids").asc())
    return top_k.select(
        F.row_number().over(w).cast("int").alias("rank"), "accounts", "transaction_ids", "amounts", "hops", "total_amount"
    )


def _cycle_search(
    spark: SparkSession, e: DataFrame, base: str, min_hops: int, max_hops: int, k: int, bound: float
):
    """Closed paths grown from their largest edge, pruned by ``bound`` (see ``find_cycles``).

    Returns the closed paths and the best ``k`` totals found. Each level is written once; the
    closed paths and the paths to grow further are filters over that written level. The last
    level only joins edges that close the loop.
    """
    paths = e.select(
        F.col("src").alias("origin"),
        F.col("dst").alias("cur"),
        F.col("amount").alias("start_amount"),
        F.col("id").alias("start_id"),
        F.col("amount").cast("decimal(28,2)").alias("total"),
        F.array(F.col("id")).alias("ids"),
        F.array(F.col("src")).alias("srcs"),
        F.array(F.col("amount")).alias("amts"),
        F.col("dst_heaviest").alias("cur_heaviest"),
    )

    def reach(remaining: int):
        # Sums of doubles may come out a little low; a cent makes up for it.
        start = F.col("start_amount").cast("double")
        onward = F.least(F.col("cur_heaviest")[remaining - 1], F.least(start, F.col("cur_heaviest")[0]) + F.lit(remaining - 1) * start)
        return F.col("total").cast("double") + onward + F.lit(0.01)

    if max_hops > 1:
        paths = paths.where(reach(max_hops - 1) >= F.lit(bound))
    nxt = e.select(F.col("id").alias("e_id"), F.col("src").alias("e_src"), F.col("dst").alias("e_dst"),
                   F.col("amount").alias("e_amount"), F.col("dst_heaviest").alias("e_dst_heaviest"))
    closed_parts, best = [], []

    for hops in range(2, max_hops + 1):
        smaller = (F.col("e_amount") < F.col("start_amount")) | (
            (F.col("e_amount") == F.col("start_amount")) & (F.col("e_id") > F.col("start_id"))
        )
        on = paths.cur == nxt.e_src
        if hops == max_hops:
            on = on & (paths.origin == nxt.e_dst)
        grown = (
            paths.join(nxt, on)
            .where(smaller & ~F.array_contains(F.col("ids"), F.col("e_id")))
            .select(
                "origin",
                F.col("e_dst").alias("cur"),
                "start_amount",
                "start_id",
                (F.col("total") + F.col("e_amount")).cast("decimal(28,2)").alias("total"),
                F.concat(F.col("ids"), F.array(F.col("e_id"))).alias("ids"),
                F.concat(F.col("srcs"), F.array(F.col("e_src"))).alias("srcs"),
                F.concat(F.col("amts"), F.array(F.col("e_amount"))).alias("amts"),
                F.col("e_dst_heaviest").alias("cur_heaviest"),
            )
        )
        # A path is written if it is a cycle, or can still become one, that reaches the bound.
        complete = (F.col("cur") == F.col("origin")) & (F.col("total").cast("double") >= F.lit(bound))
        if hops < max_hops:
            grown = grown.where(complete | (reach(max_hops - hops) >= F.lit(bound)))
        grown = _materialize(spark, grown, f"{base}/grown{hops}")
        if hops >= min_hops:
            closed = grown.where(complete)
            closed_parts.append(
                closed.select("ids", "srcs", "amts", F.lit(hops).alias("hops"), F.col("total").alias("total_amount"))
            )
            union = closed_parts[0]
            for c in closed_parts[1:]:
                union = union.unionByName(c)
            best = [float(r[0]) for r in union.orderBy(F.col("total_amount").desc()).limit(k).select("total_amount").collect()]
            if len(best) >= k:
                bound = max(bound, best[-1])
        remaining = max_hops - hops
        if remaining == 0:
            break
        paths = grown.where(reach(remaining) >= F.lit(bound))
    if not closed_parts:
        empty = spark.createDataFrame([], "ids array<string>, srcs array<string>, amts array<decimal(18,2)>, "
                                          "hops int, total_amount decimal(28,2)")
        return empty, best
    found = closed_parts[0]
    for c in closed_parts[1:]:
        found = found.unionByName(c)
    return found, best


def _on_next_days(paths: DataFrame, until: F.Column) -> DataFrame:
    """Paths copied to each UTC day (``_day``) from their last edge to ``until``, on which they may go on."""
    first_day = F.floor(F.col("last_us") / F.lit(MICROS_PER_DAY))
    return paths.withColumn("_day", F.explode(F.sequence(first_day, F.greatest(first_day, F.floor(until / F.lit(MICROS_PER_DAY))))))


def _timed_step(paths: DataFrame, e: DataFrame, until: F.Column) -> DataFrame:
    """Extend paths by an edge leaving ``cur`` strictly after ``last_us`` and at ``until`` at the latest.

    Paths and edges are joined on (account, day).
    """
    spread = _on_next_days(paths, until)
    cand = e.select(
        F.col("transaction_id").alias("e_id"), F.col("src").alias("e_src"), F.col("dst").alias("e_dst"),
        F.col("amount").alias("e_amount"), F.col("us").alias("e_us"), F.col("day").alias("_day"),
    )
    joined = spread.join(cand, (spread.cur == cand.e_src) & (spread._day == cand._day))
    return joined.where((F.col("e_us") > F.col("last_us")) & (F.col("e_us") <= until)).drop("_day")


def _time_edges(edges: DataFrame, min_amount=None) -> DataFrame:
    e = edges if min_amount is None else edges.where(F.col("amount") >= F.lit(min_amount))
    us = F.unix_micros("transaction_date")
    return e.select(
        "transaction_id", "src", "dst", "amount", "transaction_date", us.alias("us"),
        F.floor(us / F.lit(MICROS_PER_DAY)).alias("day"),
    )


def _cycle_edges(spark: SparkSession, edges: DataFrame, horizon: int, base: str, rounds: int = 3) -> DataFrame:
    """The edges that may be part of a timed cycle, and whether as its ``first``, an ``inner`` or its ``last`` transfer.

    Money can only pass through an account that receives it and sends it on within the horizon. Most
    accounts rarely do, so few edges stay, also of an account that pays very many others. Every round
    looks at the edges that the one before has left. ``until`` is the latest time at which the source
    of a first transfer may have its money back.

    The times at which an account sends and receives are kept as extremes per span of the horizon's
    length: what lies within the horizon after a time is in the rest of its span or at the start of the next.
    """
    us = F.col("us")
    e = _time_edges(edges).withColumn("span", F.floor(us / F.lit(horizon))).select(
        "*", F.lit(True).alias("first"), F.lit(True).alias("inner"), F.lit(True).alias("last"), (us + F.lit(horizon)).alias("until")
    ).drop("transaction_date")
    e = _materialize(spark, e, f"{base}/edges")
    columns = e.columns
    uses = {"starts": F.col("first"), "sends": F.col("inner") | F.col("last"), "gets": F.col("first") | F.col("inner"), "ends": F.col("last")}
    near = Window.partitionBy("account").orderBy("span")
    for n in range(rounds):
        sides = [
            e.select(F.col(side).alias("account"), "span", *[F.when(use, us).alias(name) if name in names else F.lit(None).cast("long").alias(name) for name, use in uses.items()])
            for side, names in (("src", ("starts", "sends")), ("dst", ("gets", "ends")))
        ]
        spans = sides[0].union(sides[1]).groupBy("account", "span").agg(
            *[f(name).alias(f"{name}_{f.__name__}") for name in uses for f in (F.min, F.max)]
        )
        before, after = near.rangeBetween(-1, -1), near.rangeBetween(1, 1)
        # An account's neighbouring spans may hold edges when its own has none on that side; its own edge is there in any case.
        spans = spans.select(
            "account", "span", "starts_min", F.max("starts_max").over(before).alias("starts_before"),
            "gets_min", F.max("gets_max").over(before).alias("gets_before"),
            "sends_max", F.min("sends_min").over(after).alias("sends_after"),
            "ends_max", F.min("ends_min").over(after).alias("ends_after"), F.max("ends_max").over(after).alias("ends_latest"),
        )
        source = spans.select(F.col("account").alias("src"), "span", "gets_min", "gets_before", "ends_max", "ends_after", "ends_latest")
        target = spans.select(F.col("account").alias("dst"), "span", "starts_min", "starts_before", "sends_max", "sends_after")

        def earlier(name: str) -> F.Column:
            return F.coalesce(F.col(f"{name}_min") < us, F.lit(False)) | F.coalesce(F.col(f"{name}_before") >= us - F.lit(horizon), F.lit(False))

        def later(name: str) -> F.Column:
            return F.coalesce(F.col(f"{name}_max") > us, F.lit(False)) | F.coalesce(F.col(f"{name}_after") <= us + F.lit(horizon), F.lit(False))

        back = F.when(F.col("ends_after") <= us + F.lit(horizon), F.least("ends_latest", us + F.lit(horizon))).otherwise(F.col("ends_max"))
        left = e.drop("until").join(source, ["src", "span"]).join(target, ["dst", "span"]).withColumns({
            "first": F.col("first") & later("ends") & later("sends"),
            "inner": F.col("inner") & earlier("gets") & later("sends"),
            "last": F.col("last") & earlier("gets") & earlier("starts"),
            "until": back,
        })
        e = _materialize(spark, left.where("first or inner or last").select(*columns), f"{base}/edges{n + 1}")
    return e


def timed_cycles(spark: SparkSession, edges: DataFrame, min_hops: int = 3, max_hops: int = 6, hours: float = 48):
    """Cycles of ``min_hops``..``max_hops`` transfers in strictly increasing time, closed within
    ``hours`` of the first. Accounts may repeat. Listed from the earliest transfer.

    A cycle is a first half that leads from its start to some account and a second half that leads
    back. So only paths of half the length are written, and most open paths never arise. Both are
    made of edges that can take that place in a cycle (see ``_cycle_edges``).
    """
    horizon = int(hours * MICROS_PER_HOUR)
    base = work_dir(spark, "timed_cycles")
    e = _cycle_edges(spark, edges, horizon, base)
    inner, last = e.where("inner"), e.where("last")

    def paths(edges: DataFrame) -> DataFrame:
        return edges.select(
            F.col("src").alias("origin"), F.col("dst").alias("cur"), F.col("us").alias("start_us"), F.col("us").alias("last_us"), "until",
            F.col("amount").cast("decimal(28,2)").alias("total"), F.array("transaction_id").alias("ids"), F.array("src").alias("srcs"),
        )

    def onward(paths: DataFrame, edges: DataFrame, until: F.Column) -> DataFrame:
        return _timed_step(paths, edges, until).select(
            "origin", F.col("e_dst").alias("cur"), "start_us", F.col("e_us").alias("last_us"), "until",
            (F.col("total") + F.col("e_amount")).cast("decimal(28,2)").alias("total"),
            F.concat("ids", F.array("e_id")).alias("ids"), F.concat("srcs", F.array("e_src")).alias("srcs"),
        )

    # ``open`` are the beginnings of second halves, which still lack their last transfer.
    firsts, open_, backs = {1: paths(e.where("first"))}, paths(inner), {1: paths(last)}
    in_horizon = F.col("start_us") + F.lit(horizon)
    for hops in range(2, (max_hops + 1) // 2 + 1):
        firsts[hops] = _materialize(spark, onward(firsts[hops - 1], inner, F.col("until")), f"{base}/first{hops}")
        if hops <= max_hops // 2:
            backs[hops] = _materialize(spark, onward(open_, last, in_horizon), f"{base}/back{hops}")
        if hops < max_hops // 2:
            open_ = _materialize(spark, onward(open_, inner, in_horizon), f"{base}/open{hops}")
    found = []
    for hops in range(min_hops, max_hops + 1):
        # Two busy accounts have many paths between them, but few on one day.
        first = _on_next_days(firsts[(hops + 1) // 2], F.col("until"))
        back = backs[hops // 2].withColumn("_day", F.floor(F.col("start_us") / F.lit(MICROS_PER_DAY)))
        back = back.select(*[F.col(c).alias(f"back_{c}") for c in first.columns])
        in_time = (F.col("back_start_us") > F.col("last_us")) & (F.col("back_last_us") <= F.col("start_us") + F.lit(horizon))
        meet = (F.col("cur") == F.col("back_origin")) & (F.col("origin") == F.col("back_cur")) & (F.col("_day") == F.col("back__day"))
        closed = first.join(back, meet & in_time)
        found.append(closed.select(
            F.concat("ids", "back_ids").alias("transaction_ids"),
            F.concat("srcs", "back_srcs", F.array("origin")).alias("accounts"),
            F.lit(hops).cast("int").alias("hops"),
            (F.col("total") + F.col("back_total")).cast("decimal(28,2)").alias("total_amount"),
            F.timestamp_micros("start_us").alias("start_time"),
            F.timestamp_micros("back_last_us").alias("end_time"),
        ))
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def layering_chains(spark: SparkSession, edges: DataFrame, hops: int = 4, hours: float = 24, min_amount=50_000):
    """Chains of exactly ``hops`` transfers of at least ``min_amount``, each later than the one
    before, the last within ``hours`` of the first, through distinct accounts; counted per origin
    and destination with the total of the chains' first amounts."""
    horizon = int(hours * MICROS_PER_HOUR)
    base = work_dir(spark, "layering_chains")
    e = _materialize(spark, _time_edges(edges, min_amount).where(F.col("src") != F.col("dst")), f"{base}/edges")
    paths = e.select(
        F.col("src").alias("origin"), F.col("dst").alias("cur"), F.col("us").alias("start_us"),
        F.col("us").alias("last_us"), F.col("amount").alias("first_amount"),
        F.array("src", "dst").alias("seen"),
    )
    for h in range(2, hops + 1):
        paths = _timed_step(paths, e, F.col("start_us") + F.lit(horizon)).where(~F.array_contains(F.col("seen"), F.col("e_dst"))).select(
            "origin", F.col("e_dst").alias("cur"), "start_us", F.col("e_us").alias("last_us"), "first_amount",
            F.concat("seen", F.array("e_dst")).alias("seen"),
        )
        if h < hops:
            paths = _materialize(spark, paths, f"{base}/paths{h}")
    return paths.groupBy("origin", F.col("cur").alias("destination")).agg(
        F.count(F.lit(1)).alias("chain_count"), F.sum("first_amount").cast("decimal(28,2)").alias("total_amount")
    )
