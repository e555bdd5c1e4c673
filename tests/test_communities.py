"""Communities of friend graphs with known groups."""

from __future__ import annotations

import random

from linemill.operators import communities as module
from linemill.operators.communities import communities, modularity
from linemill.sources.tables import stored


def test_planted_communities_are_recovered_by_every_run(spark):
    draws = random.Random(4)
    people = {f"p{i:03d}": i // 15 for i in range(90)}
    edges = {("p000", "p000")}
    for person, group in people.items():
        own = [p for p, g in people.items() if g == group and p != person]
        edges |= {(person, friend) for friend in draws.sample(own, 6)}
        # everyone also lists a star and, at times, an outsider
        edges.add((person, "star"))
        if draws.random() < 0.3:
            edges.add((person, draws.choice(list(people))))
    nodes = spark.createDataFrame([(p,) for p in [*people, "star", "zz-alone"]], "name string")
    lists = spark.createDataFrame(sorted(edges), "person string, friend string")
    runs = [{r.name: tuple(r)[1:] for r in communities(nodes, df).collect()} for df in (lists, lists.repartition(5))]
    assert runs[0] == runs[1]
    found = runs[0]
    assert found.keys() == {*people, "star", "zz-alone"} and found["zz-alone"] == ("zz-alone", 1, None)
    assert all(found[p][0] == f"p{15 * g:03d}" and found[p][1] in (15, 16) and found[p][2] > 0.7 for p, g in people.items())


def test_modularity_of_two_pairs(spark):
    ties = spark.createDataFrame([(a, b, 1) for a, b in ("ab", "ba", "cd", "dc")], "node string, other string, weight bigint")
    groups = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c"), ("d", "c")], "node string, grp string")
    assert modularity(ties, groups, 4) == 0.5
    assert modularity(ties, groups.selectExpr("node", "'x' AS grp"), 4) == 0


def test_a_graph_without_ties(spark):
    nodes = spark.createDataFrame([("a",), ("b",)], "name string")
    edges = spark.createDataFrame([("a", "a")], "person string, friend string")
    assert {tuple(r) for r in communities(nodes, edges).collect()} == {("a", "a", 1, None), ("b", "b", 1, None)}


def test_groups_do_not_pass_through_the_driver(spark, monkeypatch):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df)

    monkeypatch.setattr(module, "stored", noted)
    nodes = spark.createDataFrame([(n,) for n in "abcdef"], "name string")
    edges = spark.createDataFrame([tuple(e) for e in ("ab", "bc", "ca", "de", "ef", "fd", "ad")], "person string, friend string")
    noted(communities(nodes, edges))
    assert sum("SortMergeJoin" in p for p in plans) > 3
    assert not any("Broadcast" in p for p in plans)
