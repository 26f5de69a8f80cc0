"""Hierarchies: the diamond roll-ups, closure against brute force, cycles and descendants."""

from collections import defaultdict

import pytest

from planwright.operators import hierarchy
from planwright.operators.conform import build_cube, build_dimension
from tests import builders as B

DIAMOND = [("", "ALL", "1.0"), ("ALL", "A", "1.0"), ("ALL", "B", "1.0"), ("A", "x", "1.0"), ("A", "y", "1.0"),
           ("B", "y", "1.0"), ("B", "z", "-1.0")]


@pytest.fixture(scope="module")
def diamond_cells(spark):
    rows = [("2025-01", "V", "P", org, "R", "T&M Revenue", v) for org, v in
            [("x", "10"), ("y", "5"), ("z", "2"), ("A", "15")]]
    return build_cube(B.cells(spark, rows))


def _rollup(spark, cells, weighted):
    links = hierarchy.leaf_closure(B.edges(spark, DIAMOND), weighted=weighted, include_self=True)
    out = hierarchy.rollup(cells, "org", links, [], weighted=weighted).collect()
    return {r["node"]: r["value"] for r in out}


def test_distinct_leaf_totals(spark, diamond_cells):
    got = _rollup(spark, diamond_cells, weighted=False)
    assert got == {"A": 15, "B": 7, "ALL": 17, "x": 10, "y": 5, "z": 2}


def test_weighted_totals(spark, diamond_cells):
    got = _rollup(spark, diamond_cells, weighted=True)
    assert got == {"A": 15, "B": 3, "ALL": 18, "x": 10, "y": 5, "z": 2}


def test_types_of_diamond(spark):
    dim = build_dimension(B.edges(spark, DIAMOND)).collect()
    types = defaultdict(set)
    for r in dim:
        types[r["child"]].add(r["type"])
    assert types == {"ALL": {"C"}, "A": {"C"}, "B": {"C"}, "x": {"N"}, "y": {"N"}, "z": {"N"}}
    assert len(dim) == len(DIAMOND)


def _brute_closure(edges):
    children = defaultdict(list)
    for p, c, w in edges:
        if p:
            children[p].append((c, float(w)))
    out = {}

    def walk(anc, node, depth, weight):
        for c, w in children.get(node, []):
            key = (anc, c)
            d, n, s = out.get(key, (depth + 1, 0, 0.0))
            out[key] = (min(d, depth + 1), n + 1, s + weight * w)
            walk(anc, c, depth + 1, weight * w)

    for a in list(children):
        walk(a, a, 0, 1.0)
    return out


def test_closure_matches_brute_force(spark):
    # a small DAG with two routes to one leaf, a repeated edge and a negative weight
    rows = DIAMOND + [("A", "q", "2.0"), ("B", "q", "1.0"), ("q", "leaf", "0.5"), ("ALL", "A", "1.0")]
    distinct = sorted(set(rows))
    got = {(r["ancestor"], r["member"]): (r["min_depth"], r["paths"], r["weight"])
           for r in hierarchy.closure(hierarchy.edge_table(B.edges(spark, rows))).collect()}
    assert got == _brute_closure(distinct)


def test_closure_depth_one_rows_are_edges(spark):
    got = hierarchy.closure(hierarchy.edge_table(B.edges(spark, DIAMOND))).filter("min_depth = 1")
    pairs = {(r["ancestor"], r["member"]) for r in got.collect()}
    assert pairs == {(p, c) for p, c, _ in DIAMOND if p}


def test_closure_fails_on_cycle(spark):
    looped = DIAMOND + [("z", "B", "1.0")]
    with pytest.raises(hierarchy.HierarchyCycleError, match="org"):
        hierarchy.closure(hierarchy.tagged_edges({"org": B.edges(spark, looped)})).collect()


def test_self_edge_is_a_single_pair(spark):
    rows = [("", "All", "1.0"), ("All", "Valuation", "1.0"), ("Valuation", "Valuation", "1.0"),
            ("Valuation", "Valuation Sold", "1.0")]
    got = {(r["ancestor"], r["member"]): (r["min_depth"], r["paths"])
           for r in hierarchy.closure(hierarchy.edge_table(B.edges(spark, rows))).collect()}
    assert got[("Valuation", "Valuation")] == (1, 1)
    assert got[("All", "Valuation Sold")] == (2, 1)


def test_cycle_members(spark):
    rows = DIAMOND + [("z", "B", "1.0"), ("m", "m", "1.0")]
    got = {r["member"] for r in hierarchy.cycle_members(hierarchy.edge_table(B.edges(spark, rows))).collect()}
    assert got == {"B", "z", "m"}


def test_no_cycles_in_dag(spark):
    assert hierarchy.cycle_members(hierarchy.edge_table(B.edges(spark, DIAMOND))).count() == 0


def test_descendants_shortest_depth(spark):
    rows = DIAMOND + [("ALL", "y", "1.0")]
    got = {r["member"]: r["depth"] for r in
           hierarchy.descendants(spark, hierarchy.edge_table(B.edges(spark, rows)), "ALL").collect()}
    assert got == {"ALL": 0, "A": 1, "B": 1, "y": 1, "x": 2, "z": 2}


def test_descendants_survive_cycles(spark):
    rows = DIAMOND + [("z", "ALL", "1.0")]
    got = {r["member"] for r in
           hierarchy.descendants(spark, hierarchy.edge_table(B.edges(spark, rows)), "B").collect()}
    assert got == {"B", "y", "z", "ALL", "A", "x"}
