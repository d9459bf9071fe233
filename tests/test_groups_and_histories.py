"""Customer accounts, warehouse routes and product versions against plain-Python searches and replays."""

import datetime as dt
import heapq
import os
import random
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from cargoscope.functions.graph import connected_groups
from cargoscope.plans import changes, customers, logistics, writes
from cargoscope.sources.sinks import read_rollup


def tables_dir(sf):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def read(sf, name):
    return pd.read_parquet(os.path.join(tables_dir(sf), f"{name}.parquet")).astype(object)


def smallest_reachable(links):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(near):
        todo = [] if start in found else [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


def test_groups_of_chains_stars_and_rings(spark):
    rng = random.Random(3)
    chain = [f"c{i:03d}" for i in range(120)]
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [("hub", f"h{i}") for i in range(50)] + [("r1", "r2"), ("r2", "r3"), ("r3", "r1"), ("r1", "r2")]
    df = spark.createDataFrame(links + [("alone", "alone"), (None, "x"), ("x", None)], "a string, b string")
    assert {(r.node, r.smallest) for r in connected_groups(df).collect()} == set(smallest_reachable(links).items())
    assert connected_groups(df.limit(0)).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_accounts_match_a_search(spark, sf):
    orders, ships = read(sf, "customer_order"), read(sf, "shipment")
    names = orders[orders.customer_name.notna()]
    by_order = names.groupby("id").customer_name.agg(set).to_dict()
    links = []
    for s in ships.itertuples():
        who = s.recipient or {}
        mail, phone = (who.get("email") or "").strip(" ").lower(), (who.get("phone") or "").strip(" ")
        ties = [("~e", mail)] * ("@" in mail and "." in mail) + [("~p", phone)] * (phone.startswith("+") and len(phone) >= 6)
        links += [(("name", n), t) for n in by_order.get(s.order_id, ()) for t in ties]
    found = smallest_reachable(links)
    account = {n: found.get(("name", n), ("name", n))[1] for n in names.customer_name.unique()}
    size, count, revenue = Counter(account.values()), Counter(), Counter()
    for o in names.itertuples():
        if pd.isna(o.deleted_at) and o.status is not None and o.status not in ("cancelled", "returned"):
            count[account[o.customer_name]] += 1
            revenue[account[o.customer_name]] += o.total_amount or 0
    got = [tuple(r) for r in customers.customer_accounts(spark, tables_dir(sf)).collect()]
    assert sorted(got) == sorted((n, a, size[a], count[a], revenue[a]) for n, a in account.items())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_routes_match_a_plain_search(spark, sf):
    onward, places = defaultdict(list), set()
    for lane in read(sf, "lane").itertuples():
        if lane.origin is not None and lane.destination is not None and lane.distance_km is not None and lane.distance_km > 0:
            onward[lane.origin].append((lane.destination, lane.distance_km))
            places |= {lane.origin, lane.destination}
    want = {}
    for w in read(sf, "warehouse").itertuples():
        parts = (w.address or "").split(",")
        city = parts[2].strip(" ") if len(parts) > 2 else ""
        if w.is_active is not True or not city:
            continue
        todo, done = [(0, 0, p) for p in places if re.fullmatch(re.escape(city) + " [0-9]+", p)], set()
        heapq.heapify(todo)
        while todo:
            km, legs, place = heapq.heappop(todo)
            if place not in done:
                done.add(place)
                want[w.id, place] = min(want.get((w.id, place), (km, legs)), (km, legs))
                for to, more in onward[place]:
                    heapq.heappush(todo, (km + more, legs + 1, to))
    got = logistics.warehouse_routes(spark, tables_dir(sf)).collect()
    assert len(got) == len(want) and {(r.warehouse_id, r.place): (r.distance_km, r.legs) for r in got} == want


def expected_versions(sf):
    """Versions as (product, from, to, sku, name, category, price), from a replay of one change at a time."""
    live, seen, history = {}, set(), defaultdict(list)
    for p in read(sf, "product").itertuples():
        values = (p.sku, p.name, p.category, p.unit_price)
        seen.add(p.id)
        history[p.id].append((None, values))
        if pd.isna(p.deleted_at):
            live[p.id] = values
        else:
            history[p.id].append((p.deleted_at, None))
    todo = read(sf, "dimension_change")
    for c in todo[todo.table_name == "product"].sort_values(["at", "id"]).itertuples():
        v = c.values or {}
        price = v.get("unit_price")
        if price is not None and price <= 0:
            continue
        if c.op == "create" and c.key not in seen and v.get("sku") and v.get("name") and v["sku"] not in {x[0] for x in live.values()}:
            live[c.key] = (v["sku"], v["name"], v.get("category"), price)
            seen.add(c.key)
        elif c.op == "update" and c.key in live:
            old = live[c.key]
            live[c.key] = (old[0], *[o if v.get(f) is None else v[f] for f, o in zip(("name", "category", "unit_price"), old[1:])])
        elif c.op == "delete" and c.key in live:
            del live[c.key]
        else:
            continue
        history[c.key].append((c.at, live.get(c.key)))
    out = set()
    for product, steps in history.items():
        lasting = [s for s, after in zip(steps, [*steps[1:], None]) if after is None or after[0] != s[0]]
        begun = [s for i, s in enumerate(lasting) if i == 0 or s[1] != lasting[i - 1][1]]
        kept = [(s, after) for s, after in zip(begun, [*begun[1:], (None, None)]) if s[1] is not None]
        out |= {(product, n, s[0], after[0], *s[1]) for n, (s, after) in enumerate(kept, 1)}
    return out


def plain(v):
    return v.to_pydatetime().replace(tzinfo=None) if isinstance(v, pd.Timestamp) else v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v


def test_product_versions_match_a_replay(spark):
    got = [tuple(map(plain, r)) for r in changes.product_history(spark, tables_dir("sf0.01")).collect()]
    want = {tuple(map(plain, r)) for r in expected_versions("sf0.01")}
    assert len(got) == len(want) and set(got) == want and max(r[1] for r in got) > 1


def test_products_that_depend_on_others_through_their_sku(spark):
    from cargoscope.operators.dimensions import product_history, replay_catalogue
    t = [dt.datetime(2026, 1, d) for d in range(1, 12)]
    products = spark.createDataFrame([("p", "A", "Pen", "office", 1.0, None)], "id string, sku string, name string, category string, unit_price double, deleted_at timestamp")
    asked = [("1", t[0], "create", "q", "A", "Ink", None, 2.0), ("2", t[1], "create", "q", "B", "Ink", None, 2.0), ("3", t[2], "create", "q", "C", "Ink", None, 2.0),
             ("4", t[3], "delete", "p", None, None, None, None), ("5", t[4], "create", "r", "A", "Cap", "", 3.0), ("6", t[5], "update", "r", None, None, None, 4.0),
             ("7", t[5], "update", "r", None, None, None, 3.0), ("8", t[6], "update", "p", None, "Old", None, None), ("9", t[7], "rename", "r", None, "Old", None, None),
             ("a", t[8], "create", "s", "", "None", None, 1.0), ("b", t[8], "create", "s", "S", "Brief", None, 1.0), ("c", t[8], "delete", "s", None, None, None, None)]
    replayed = replay_catalogue(products, spark.createDataFrame(asked, "change_id string, at timestamp, op string, id string, sku string, name string, category string, unit_price double"))
    assert {r.change_id: r.reason for r in replayed.collect() if r.reason} == {
        "1": "duplicate_sku", "3": "duplicate_id", "8": "not_found", "9": "bad_op", "a": "missing_field"}
    assert sorted(tuple(r)[:5] for r in product_history(products, replayed).collect()) == [
        ("p", 1, None, t[3], "A"), ("q", 1, t[1], None, "B"), ("r", 1, t[4], None, "A")]


def test_histories_are_written(spark, tmp_path):
    out = str(tmp_path)
    writes.rebuild_inventory_history(spark, tables_dir("sf0.001"), out)
    writes.rebuild_inventory_history(spark, tables_dir("sf0.001"), out)
    assert read_rollup(spark, f"{out}/inventory_snapshot").count() == 730
    writes.keep_product_history(spark, tables_dir("sf0.001"), out)
    assert spark.read.parquet(f"{out}/rejected_changes").filter("reason is null").count() == 0
    assert spark.read.parquet(f"{out}/product_history").count() > 0
