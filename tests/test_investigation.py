"""Investigation jobs against SQL, and against plain searches on random graphs with chains and one busy account."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque

import pytest

from ledgerflow.operators import reach
from ledgerflow.operators.components import connected_components
from ledgerflow.plans import investigation as I
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_dir, duck_over

CASES = [(I.alert_networks_job, I.ALERT_NETWORKS_SQL), (I.watchlist_exposure_job, I.WATCHLIST_EXPOSURE_SQL)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, folder):
    result = query(spark, data_dir(folder))
    assert_same_rows(spark_rows(result), duck_rows(duck_over(data_dir(folder)), sql), abs_=0.01)


def links(seed: int) -> list[tuple[str, str]]:
    """A long chain, random links, a loop, a link of an account to itself and one account linked with many."""
    rng = random.Random(seed)
    chain = [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(25)]
    loose = [(f"n{rng.randrange(60):02d}", f"n{rng.randrange(60):02d}") for _ in range(60)]
    busy = [("busy", f"b{i:03d}") for i in range(300)] + [(f"b{i:03d}", "busy") for i in range(0, 300, 7)]
    return [*chain, *loose, *busy, ("self", "self"), ("c25", "n00"), ("n01", "busy"), *chain[:3]]


def distances(pairs, starts) -> dict[str, int]:
    onward = defaultdict(set)
    for a, b in pairs:
        onward[a].add(b)
    found, queue = {s: 0 for s in starts}, deque(starts)
    while queue:
        at = queue.popleft()
        for b in onward[at] - found.keys():
            found[b] = found[at] + 1
            queue.append(b)
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_watchlist_hops_equal_a_plain_search(spark, seed):
    pairs, listed = links(seed), ["c03", "n05", "never seen"]
    schema = "account_id string, counterparty_account_id string"
    onlist = spark.createDataFrame([(a,) for a in [*listed, "c03"]], "account_id string")
    found = {r[0]: r[1:] for r in reach.watchlist_hops(spark.createDataFrame(pairs, schema), onlist).collect()}
    received, sent = distances(pairs, listed), distances([(b, a) for a, b in pairs], listed)
    assert found == {a: (sent.get(a), received.get(a)) for a in sent.keys() | received.keys()}
    turned = spark.createDataFrame([(b, a) for a, b in pairs], schema)
    assert {r[0]: (r[2], r[1]) for r in reach.watchlist_hops(turned, onlist).collect()} == found


@pytest.mark.parametrize("seed", [3, 4])
def test_components_of_text_ids_equal_a_plain_search(spark, seed):
    pairs = links(seed)
    found = dict(map(tuple, connected_components(spark.createDataFrame(pairs, "a string, b string")).collect()))
    both = pairs + [(b, a) for a, b in pairs]
    nodes = {a for a, b in both if a != b}
    assert found == {a: min(distances(both, [a])) for a in nodes}


def traced(rows, listed, reach_s) -> dict[str, int]:
    """Hops of each transfer, taken in the order of time."""
    hops, paid_in = {}, defaultdict(list)
    for time in sorted({r[3] for r in rows}):
        now = [r for r in rows if r[3] == time]
        for tid, a, _, t in now:
            fed = [h for s, h in paid_in[a] if t - s <= reach_s]
            if a in listed or fed:
                hops[tid] = 1 if a in listed else 1 + min(fed)
        for tid, _, b, t in now:
            if tid in hops:
                paid_in[b].append((t, hops[tid]))
    return hops


@pytest.mark.parametrize("seed", [5, 6, 7])
def test_traced_funds_equal_a_search_in_time_order(spark, seed):
    rng = random.Random(seed)
    rows = [(f"t{i:04d}", f"a{rng.choice([0, rng.randrange(40)])}", f"a{rng.randrange(40)}", rng.randrange(0, 3_000_000, 3600)) for i in range(700)]
    rows += [("edge1", "L", "x", 0), ("edge2", "x", "y", 48 * 3600), ("edge3", "x", "y", 48 * 3600 + 1), ("edge4", "x", "y", 0)]
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    data = [(i, a, b, 1, start + dt.timedelta(seconds=t)) for i, a, b, t in rows]
    df = spark.createDataFrame(data, "transaction_id string, account_id string, counterparty_account_id string, amount int, transaction_date timestamp")
    listed = spark.createDataFrame([("a1",), ("a1",), ("L",)], "account_id string")
    found = reach.trace_funds(df, listed, 48)
    assert {r["transaction_id"]: r["hops"] for r in found.collect()} == traced(rows, {"a1", "L"}, 48 * 3600)


def test_funds_of_no_listed_account(spark, sf001):
    transfers = I.transfers(I.clean_set(spark, sf001))
    assert reach.trace_funds(transfers, spark.createDataFrame([], "account_id string")).count() == 0
