"""Operators on small hand-built tables, including NULL keys and repeated rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from carelens.operators import joins
from carelens.operators.aggregates import distinct_rows, group_extreme, override_where, sort_rows, sorted_list_agg
from carelens.operators.graph import components_through_hubs, label_components
from carelens.operators.hierarchy import ancestry, self_and_children
from carelens.operators.history import distinct_count_null_as_value, latest_with_ties, pick_one_per_key
from carelens.operators.intervals import covered_segments, day_events
from carelens.operators.joins import add_client_columns, exclude_members, merge_on_client


def test_merge_on_client_matches_null_keys_and_suffixes(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c")], "clientObjectId bigint, v string")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "clientObjectId bigint, v string")
    out = merge_on_client(left, right)
    assert out.columns == ["clientObjectId", "v_x", "v_y"]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(
        [(1, "a", "x"), (1, "a", "y"), (None, "b", "z"), (2, "c", None)], key=repr
    )


def test_add_client_columns_keeps_rows_and_adds_no_key(spark):
    rows = spark.createDataFrame([(1, "p"), (1, "p"), (None, "q"), (9, "r")], "clientObjectId bigint, w string")
    clients = spark.createDataFrame([(1, "Ann"), (2, "Bob")], "objectId bigint, name string")
    out = add_client_columns(rows, clients, [("name", "clientName")])
    assert out.columns == ["clientObjectId", "w", "clientName"]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(
        [(1, "p", "Ann"), (1, "p", "Ann"), (None, "q", None), (9, "r", None)], key=repr
    )


def test_exclude_members_keeps_null(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    members = spark.createDataFrame([(2,)], "m bigint")
    assert sorted(r.k or 0 for r in exclude_members(df, "k", members, "m").collect()) == [0, 1]


def test_distinct_count_null_as_value(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "c bigint")
    assert df.agg(distinct_count_null_as_value("c")).first()[0] == 3
    assert df.filter("false").agg(distinct_count_null_as_value("c")).first()[0] == 0
    assert df.agg(F.count_distinct("c")).first()[0] == 2


def test_latest_with_ties_returns_all_rows_at_newest_qualifying_time(spark):
    df = spark.createDataFrame(
        [(7, 152, 1), (7, 152, 2), (7, 100, 2), (7, 100, 3), (8, 100, 5), (None, 152, 9)],
        "c bigint, type int, t int",
    )
    loose = latest_with_ties(df, "c", "t", F.col("type") == 152)
    strict = latest_with_ties(df, "c", "t", F.col("type") == 152, strict=True)
    assert sorted(map(tuple, loose.collect())) == [(7, 100, 2), (7, 152, 2)]
    assert sorted(map(tuple, strict.collect())) == [(7, 152, 2)]


def test_pick_one_per_key_ties_go_to_highest_id_and_null_is_a_group(spark):
    df = spark.createDataFrame(
        [(1, 1, 5), (1, 2, 9), (1, 3, 9), (None, 4, 1), (None, 5, 2)], "k bigint, id bigint, t int"
    )
    newest = sorted(map(tuple, pick_one_per_key(df, "k", ["t", "id"]).collect()), key=repr)
    assert newest == sorted([(1, 3, 9), (None, 5, 2)], key=repr)
    oldest = sorted(map(tuple, pick_one_per_key(df, "k", ["t", "id"], latest=False).collect()), key=repr)
    assert oldest == sorted([(1, 1, 5), (None, 4, 1)], key=repr)


def test_self_and_children_descends_one_level(spark):
    nodes = spark.createDataFrame(
        [(1, "Root", None), (10, "Huur site", 1), (20, "Ward", 10), (30, "Room", 20), (40, "Other", 1)],
        "objectId bigint, name string, parentObjectId bigint",
    )
    got = self_and_children(nodes, F.lower("name").contains("huur"))
    assert sorted(r.objectId for r in got.collect()) == [10, 20]


def test_ancestry_stops_at_missing_parents_and_cycles(spark):
    loc = spark.createDataFrame(
        [
            (1, None, 4), (2, 1, 3), (3, 2, 2), (4, 3, 1),  # a proper chain to the root
            (5, 999, 1),  # missing parent
            (6, 7, 2), (7, 6, 2),  # a cycle
            (8, 6, 1),  # hangs below the cycle
        ],
        "objectId bigint, parentObjectId bigint, type int",
    )
    got = {(r.locationId, r.ancestorId): (r.depth, r.ancestorType, r.rootReached) for r in ancestry(loc).collect()}
    assert got[(4, 1)] == (3, 4, True) and got[(4, 3)] == (1, 2, True)
    assert not any(k[0] == 5 for k in got)
    assert got[(6, 7)] == (1, 2, False) and (6, 6) not in got
    assert got[(8, 6)] == (1, 2, False) and got[(8, 7)] == (2, 2, False)
    assert len(got) == 3 + 2 + 1 + 2 + 1 + 1


def _brute_union_days(periods):
    days = set()
    for b, e in periods:
        d = b
        while d <= e:
            days.add(d)
            d += dt.timedelta(days=1)
    return days


def test_day_events_union_equals_brute_force(spark):
    rnd = random.Random(7)
    base = dt.date(2020, 1, 1)
    rows = []
    for k in range(6):
        for _ in range(rnd.randint(1, 12)):
            b = base + dt.timedelta(days=rnd.randint(0, 60))
            rows.append((k, b, b + dt.timedelta(days=rnd.randint(0, 9))))
    rows += rows[:3]  # repeated rows
    df = spark.createDataFrame(rows, "k int, b date, e date")
    seg = covered_segments(day_events(df, ["k"], F.col("b"), F.date_add("e", 1)), ["k"]).collect()
    for k in range(6):
        mine = set()
        for r in seg:
            if r.k == k:
                mine |= _brute_union_days([(r.segBegin, r.segEnd - dt.timedelta(days=1))])
        assert mine == _brute_union_days([(b, e) for kk, b, e in rows if kk == k])
    # segments are maximal: no two touch
    by_key = {}
    for r in seg:
        by_key.setdefault(r.k, []).append((r.segBegin, r.segEnd))
    for spans in by_key.values():
        spans.sort()
        for (b1, e1), (b2, _) in zip(spans, spans[1:]):
            assert e1 < b2


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    links = [(rnd.randint(1, 40), rnd.randint(1, 25)) for _ in range(45)] + [(99, 500)]
    df = spark.createDataFrame(links, "node bigint, hub bigint")
    got = {r.node: r.component for r in components_through_hubs(df, "node", "hub").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_hub = {}
    for n, h in links:
        by_hub.setdefault(h, []).append(n)
    for ns in by_hub.values():
        for n in ns[1:]:
            a, b = find(ns[0]), find(n)
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n, _ in links:
        groups.setdefault(find(n), set()).add(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    assert got == expected


def test_components_of_a_giant_group(spark):
    """Half of all nodes share one hub, and chains hang on to some of them."""
    links = [(n, 0) for n in range(1000, 2000)] + [(n, n + 10_000) for n in range(1500, 2000)]
    links += [(n - 1400, n + 10_000) for n in range(1500, 1600)] + [(n, n + 50_000) for n in range(5000, 5900)]
    df = spark.createDataFrame([*links, (77, None), (None, 0)], "node bigint, hub bigint")
    got = {r.node: r.component for r in components_through_hubs(df, "node", "hub").collect()}
    assert got == {n: n if n >= 5000 else 100 for n, _ in links}


def test_override_where_tests_the_row_before_any_change(spark):
    df = spark.createDataFrame([(1, "one"), (2, "two"), (None, "none")], "site bigint, name string")
    out = override_where(df, F.col("site") == 1, {"site": F.lit(9).cast("bigint"), "name": F.lit("nine")})
    assert out.columns == ["site", "name"]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([(9, "nine"), (2, "two"), (None, "none")], key=repr)


def test_sorted_list_agg_drops_null_keys_and_values(spark):
    df = spark.createDataFrame(
        [(1, "b"), (1, "a"), (1, "b"), (1, None), (2, None), (None, "z"), (3, "Z"), (3, "a")],
        "k bigint, v string",
    )
    out = {r.k: r.v for r in sorted_list_agg(df, "k", "v").collect()}
    assert out == {1: "a, b", 2: None, 3: "Z, a"}


def test_component_rounds_follow_the_logarithm_of_a_chain(spark):
    # a chain whose ids are scattered along it, so no run of falling ids helps
    ids = list(range(600))
    random.Random(3).shuffle(ids)
    rows = [(ids[i + step], i) for i in range(len(ids) - 1) for step in (0, 1)]
    labels, rounds = label_components(spark.createDataFrame(rows, "node long, hub long"), "node", "hub")
    assert {r.component for r in labels.collect()} == {0}
    assert rounds <= 12


def test_inner_join_keeps_both_keys_and_marks_clashes(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "id long, name string")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "ref long, name string")
    out = joins.inner_join_on(left, right, "id", "ref")
    assert out.columns == ["id", "name_x", "ref", "name_y"]
    assert sorted(map(tuple, out.collect())) == [(1, "a", 1, "x"), (1, "a", 1, "y")]
    assert joins.inner_join_on(left, right, "id", "ref", null_safe=True).count() == 3
    same = joins.inner_join_on(left, right.withColumnRenamed("ref", "id"), "id", "id")
    assert same.columns == ["id", "name_x", "name_y"] and same.count() == 2


def test_single_client_columns(spark):
    clients = spark.createDataFrame(
        [(1, "A1", "012", "Ann", "F", "a@x", "06")],
        "objectId long, identificationNo string, bsn string, name string, gender string, emailAddress string, mobilePhone string",
    )
    rows = spark.createDataFrame([(1,), (None,)], "clientObjectId long")
    presets = {
        joins.add_identification_number: ("identificationNo", "A1"),
        joins.add_client_bsn: ("clientBsn", "012"),
        joins.add_client_name: ("clientName", "Ann"),
        joins.add_client_gender: ("clientGender", "F"),
        joins.add_client_email: ("clientEmail", "a@x"),
        joins.add_client_mobile: ("clientMobile", "06"),
    }
    for add, (column, value) in presets.items():
        out = add(rows, clients)
        assert out.columns == ["clientObjectId", column]
        assert {tuple(r) for r in out.collect()} == {(1, value), (None, None)}


def test_distinct_extreme_and_sorted_rows(spark):
    df = spark.createDataFrame([(1, 5), (1, None), (None, 2), (None, 3), (1, 5)], "k long, v int")
    assert distinct_rows(df, ["k"]).count() == 2
    assert {tuple(r) for r in group_extreme(df, "k", "v").collect()} == {(1, 5), (None, 3)}
    assert {tuple(r) for r in group_extreme(df, "k", "v", latest=False, name="low").collect()} == {(1, 5), (None, 2)}
    assert [tuple(r) for r in sort_rows(df, ["k", "v"]).collect()] == [(1, 5), (1, 5), (1, None), (None, 2), (None, 3)]
