"""Graph jobs against SQL, a brute-force cycle search and a dense power iteration."""

from __future__ import annotations

import decimal
import itertools

import numpy as np
import pytest

from ledgerflow.operators import graph as G
from ledgerflow.plans import graph as GP
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (GP.graph_edges, GP.GRAPH_EDGES_SQL),
    (GP.weighted_edges, GP.WEIGHTED_EDGES_SQL),
    (GP.account_universe, GP.ACCOUNT_UNIVERSE_SQL),
    (GP.graph_vertices, GP.GRAPH_VERTICES_SQL),
    (GP.timed_cycles, GP.TIMED_CYCLES_SQL),
    (GP.layering_chains, GP.LAYERING_CHAINS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, duck_sf01, query, sql):
    assert_same_rows(spark_rows(query(spark, sf01)), duck_rows(duck_sf01, sql))


def _edges_df(spark, rows):
    return spark.createDataFrame(
        [(s, d, i, a) for i, (s, d, a) in rows],
        "src string, dst string, transaction_id string, amount decimal(18,2)",
    )


def brute_cycles(rows, min_hops, max_hops, min_amount):
    """All cycles of distinct edges as rotation classes, written from their smallest id."""
    edges = [(i, s, d, a) for i, (s, d, a) in rows if a > min_amount]
    out = {}
    for h in range(min_hops, max_hops + 1):
        for seq in itertools.permutations(edges, h):
            if all(seq[j][2] == seq[(j + 1) % h][1] for j in range(h)):
                ids = [e[0] for e in seq]
                p = ids.index(min(ids))
                rot = seq[p:] + seq[:p]
                out[tuple(e[0] for e in rot)] = (sum(e[3] for e in rot), [e[1] for e in rot])
    ranked = sorted(out.items(), key=lambda kv: (-kv[1][0], kv[0]))
    return ranked


def test_find_cycles_equals_brute_force(spark):
    # Small made-up graph with parallel edges, a self-loop, a figure-eight and equal totals.
    import decimal

    raw = [
        ("a", "b", 50), ("b", "c", 40), ("c", "a", 30), ("a", "b", 20), ("b", "a", 35), ("c", "c", 60),
        ("c", "d", 45), ("d", "a", 25), ("a", "a", 15), ("d", "b", 55), ("b", "d", 12), ("d", "c", 33),
        ("a", "c", 5), ("c", "b", 50),
    ]
    rows = [(f"T{i:03d}", (s, d, decimal.Decimal(a))) for i, (s, d, a) in enumerate(raw)]
    df = _edges_df(spark, rows)
    got = G.find_cycles(spark, df, 3, 6, 10, 20, seed_edges=4).collect()
    want = brute_cycles(rows, 3, 6, 10)[:20]
    assert [tuple(r["transaction_ids"]) for r in got] == [k for k, _ in want]
    for r, (_k, (total, srcs)) in zip(got, want):
        assert r["total_amount"] == total
        assert list(r["accounts"]) == srcs + [srcs[0]]


def test_pagerank_matches_power_iteration(spark):
    # Made-up weighted graph with a dangling vertex.
    raw = [("a", "b", 10.0), ("b", "c", 5.0), ("c", "a", 1.0), ("a", "c", 3.0), ("c", "d", 2.0), ("e", "a", 4.0)]
    w = spark.createDataFrame(raw, "src string, dst string, total_amount double")
    got = {r["account_id"]: r["pagerank"] for r in G.pagerank(spark, w).collect()}
    names = sorted({x for s, d, _ in raw for x in (s, d)})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for s, d, x in raw:
        m[idx[d], idx[s]] += x
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(100):
        dangling = r[out == 0].sum()
        nr = 0.15 / n + 0.85 * (m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0) + dangling / n)
        done = np.abs(nr - r).sum() < n * 1e-6
        r = nr
        if done:
            break
    for name in names:
        assert abs(got[name] - r[idx[name]]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_pagerank_single_edge(spark):
    # Made-up graph of one edge.
    w = spark.createDataFrame([("A", "B", 1.0)], "src string, dst string, total_amount double")
    got = {r["account_id"]: r["pagerank"] for r in G.pagerank(spark, w).collect()}
    assert abs(got["A"] - 0.3509) < 1e-3 and abs(got["B"] - 0.6491) < 1e-3


def test_top_cycles_runs_and_is_canonical(spark, sf001):
    res = GP.top_cycles(spark, sf001).collect()
    assert len(res) <= 20
    totals = [r["total_amount"] for r in res]
    assert totals == sorted(totals, reverse=True)
    for r in res:
        ids = list(r["transaction_ids"])
        assert ids[0] == min(ids) and len(ids) == r["hops"] and 3 <= r["hops"] <= 6
        assert r["accounts"][0] == r["accounts"][-1]


def test_top_cycles_matches_sql_bruteforce_on_large_edges(spark, sf01, duck_sf01):
    edges = GP._edges(spark, sf01)
    got = G.find_cycles(spark, edges, 3, 4, 300_000, 20).collect()
    sql = GP.TRANSFERS_SQL + """
    , e AS (SELECT transaction_id AS id, account_id AS src, counterparty_account_id AS dst, amount FROM tr WHERE amount > 300000),
    p AS (
      WITH RECURSIVE q(origin, cur, ids, srcs, total, hops) AS (
        SELECT src, dst, [id], [src], CAST(amount AS DECIMAL(28,2)), 1 FROM e
        UNION ALL
        SELECT q.origin, e.dst, list_append(q.ids, e.id), list_append(q.srcs, e.src), q.total + e.amount, q.hops + 1
        FROM q JOIN e ON e.src = q.cur AND NOT list_contains(q.ids, e.id) AND e.id > q.ids[1]
        WHERE q.hops < 4)
      SELECT * FROM q)
    SELECT ids, total FROM p WHERE hops >= 3 AND cur = origin ORDER BY total DESC, ids LIMIT 20
    """
    want = duck_sf01.execute(sql).fetchall()
    assert [list(r["transaction_ids"]) for r in got] == [list(w[0]) for w in want]


def test_find_cycles_with_rotations(spark):
    # Made-up triangle and square sharing an account.
    import decimal

    raw = [("a", "b", 50), ("b", "c", 40), ("c", "a", 30), ("c", "d", 45), ("d", "e", 25), ("e", "c", 35)]
    rows = [(f"T{i:03d}", (s, d, decimal.Decimal(a))) for i, (s, d, a) in enumerate(raw)]
    got = G.find_cycles(spark, _edges_df(spark, rows), 3, 6, 10, 20, rotations=True).collect()
    # The figure-eight through c (six transfers), the triangle and the square, each in every rotation.
    assert [r["total_amount"] for r in got] == [225] * 6 + [120] * 3 + [105] * 3
    tri = sorted(tuple(r["transaction_ids"]) for r in got if r["total_amount"] == 120)
    assert tri == [("T000", "T001", "T002"), ("T001", "T002", "T000"), ("T002", "T000", "T001")]
    for r in got:
        assert r["accounts"][0] == r["accounts"][-1] and len(r["transaction_ids"]) == r["hops"]


def test_vertices_from_edges_equal_vertices(spark, sf01, duck_sf01):
    from ledgerflow.sources.tables import read_table

    got = G.vertices_from_edges(GP._edges(spark, sf01), read_table(spark, sf01, "accounts"), read_table(spark, sf01, "customers"))
    assert_same_rows(spark_rows(got), duck_rows(duck_sf01, GP.GRAPH_VERTICES_SQL))


def test_heaviest_walks(spark):
    # Made-up pairs: a walk may end early, return to an account and lead to one that sends nothing.
    pairs = spark.createDataFrame([("a", "b", 5.0), ("a", "end", 9.0), ("b", "a", 2.0), ("b", "c", 1.0), ("c", "a", 4.0)],
                                  "src string, dst string, amount double")
    found = {r["account"]: r["heaviest"] for r in G.heaviest_walks(pairs, 3).collect()}
    assert found == {"a": [9.0, 9.0, 16.0], "b": [2.0, 11.0, 14.0], "c": [4.0, 13.0, 13.0]}


def test_cycle_search_drops_paths_that_cannot_reach_the_bound(spark, tmp_path):
    # Made-up transfers: a heavy one leads to a hub with many small ones, none of which can lift a cycle to the bound.
    rows = [("heavy", ("s", "hub", 900))] + [(f"out{i}", ("hub", f"x{i}", 1)) for i in range(50)] + [(f"back{i}", (f"x{i}", "s", 1)) for i in range(50)]
    edges = _edges_df(spark, [(i, (s, d, decimal.Decimal(a))) for i, (s, d, a) in rows]).withColumnRenamed("transaction_id", "id")
    walks = G.heaviest_walks(edges.selectExpr("src", "dst", "double(amount) amount"), 5).selectExpr("account as dst", "heaviest as dst_heaviest")
    G._cycle_search(spark, edges.join(walks, "dst"), str(tmp_path), 3, 6, 1, 2000.0)
    assert spark.read.parquet(str(tmp_path / "grown2")).count() == 0


def test_timed_cycles_write_no_paths_that_cannot_close(spark, monkeypatch):
    """A busy account that 200 accounts pay and that pays 200 others has 40,000 paths through it, but one loop."""
    rows = [(f"in{i}", f"a{i}", "hub", i) for i in range(200)] + [(f"out{i}", "hub", f"b{i}", 1000 + i) for i in range(200)]
    rows += [("back", "b7", "a5", 2000), ("late", "b8", "a6", 60 * 60 * 24 * 3)]
    edges = spark.createDataFrame(rows, "transaction_id string, src string, dst string, second long").selectExpr(
        "transaction_id", "src", "dst", "cast(10 as decimal(18,2)) as amount", "timestamp_seconds(1750000000 + second) as transaction_date"
    )
    written = []
    write = G._materialize

    def counted(*args):
        df = write(*args)
        written.append(df.count())
        return df

    monkeypatch.setattr(G, "_materialize", counted)
    found = G.timed_cycles(spark, edges).collect()
    assert [(r["transaction_ids"], r["accounts"]) for r in found] == [(["in5", "out7", "back"], ["a5", "hub", "b7", "a5"])]
    assert max(written) <= len(rows)
