import heapq
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.operators import graph as ops
from millrace.operators.common import WORK_DATABASE, drop_work_table
from millrace.operators.components import components
from millrace.plans import graph as plans
from millrace.sources.graph import parse_graph
from millrace.sources.lines import read_text_lines
from tests.conftest import data_root
from tests.oracle import assert_same_rows

ORACLE = [
    ("frontier_size", plans.FRONTIER_SIZE_SQL),
    ("graph_degree_stats", plans.GRAPH_DEGREE_STATS_SQL),
    ("graph_relax_round", plans.GRAPH_RELAX_ROUND_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", ORACLE, ids=[n for n, _ in ORACLE])
def test_matches_duckdb(spark, name, sql, sf):
    root = data_root(sf)
    assert_same_rows(getattr(plans, name)(spark, root), root, sql)


def lines_df(spark, texts):
    return spark.createDataFrame([("g", i, t) for i, t in enumerate(texts)], "file string, offset bigint, line string")


SMALL = ["1\t0|1|2,10,3,1,", "2\tMAX|0|4,1,", "3\tMAX|0|2,1,", "5\tMAX|0|"]


def brute_force(texts, unit=False):
    """Dijkstra (or BFS) in plain Python over the same adjacency lines."""
    adj, nodes, dist = defaultdict(list), set(), {}
    for t in texts:
        vid, rest = t.split("\t", 1)
        d, s, edges = rest.split("|", 2)
        vid = int(vid)
        nodes.add(vid)
        toks = [x for x in edges.split(",") if x]
        for i in range(0, len(toks) - 1, 2):
            adj[vid].append((int(toks[i]), 1 if unit else int(toks[i + 1])))
            nodes.add(int(toks[i]))
        if s == "1" and d != "MAX":
            dist[vid] = 0 if unit else int(d)
    heap = [(d, v) for v, d in dist.items()]
    heapq.heapify(heap)
    while heap:
        d, v = heapq.heappop(heap)
        if d > dist.get(v, float("inf")):
            continue
        for w, c in adj[v]:
            if d + c < dist.get(w, float("inf")):
                dist[w] = d + c
                heapq.heappush(heap, (d + c, w))
    return {v: dist.get(v) for v in nodes}


def test_golden_round_and_paths(spark):
    v, e = parse_graph(lines_df(spark, SMALL))
    one = {r.id: (r.distance, r.state) for r in ops.relax_round(v, e).collect()}
    assert one == {1: (0, 2), 2: (10, 1), 3: (1, 1), 5: (None, 0)}
    assert ops.frontier_size(ops.relax_round(v, e)).first().n == 2
    got = {r.id: r.distance for r in ops.shortest_paths(v, e).collect()}
    assert got == {1: 0, 2: 2, 3: 1, 4: 3, 5: None}


def test_round_limit_raises(spark):
    v, e = parse_graph(lines_df(spark, SMALL))
    with pytest.raises(ops.RoundLimitExceeded):
        ops.shortest_paths(v, e, max_rounds=1).collect()


def test_negative_cycle_raises(spark):
    v, e = parse_graph(lines_df(spark, ["1\t0|1|2,1,", "2\tMAX|0|1,-5,"]))
    with pytest.raises(ops.RoundLimitExceeded):
        ops.shortest_paths(v, e).collect()


def test_negative_cycle_is_found_early(spark):
    # Made-up graph: a long chain, and a cycle of ten vertices beside its source.
    chain = [f"{i}\t{'0|1' if i == 0 else 'MAX|0'}|{i + 1},1," for i in range(10_000)]
    chain[0] += "20000,5,"
    cycle = [f"{20_000 + i}\tMAX|0|{20_000 + (i + 1) % 10},{-10 if i == 4 else 1}," for i in range(10)]
    vertices, edges = parse_graph(lines_df(spark, chain + cycle))
    with pytest.raises(ops.NegativeCycle):
        ops.shortest_paths(vertices, edges, max_rounds=50)
    assert spark.sql(f"SHOW TABLES IN {WORK_DATABASE}").isEmpty()


def test_links_in_a_circle(spark):
    chain = [(i, i - 1) for i in range(1, 40)]
    assert not ops.has_cycle(spark.createDataFrame(chain, "id long, via long"))
    assert ops.has_cycle(spark.createDataFrame([*chain, (0, 7)], "id long, via long"))
    assert ops.has_cycle(spark.createDataFrame([(1, 1)], "id long, via long"))


def test_matches_dijkstra_on_test_graph(spark):
    root = data_root("sf0.01")
    texts = [r.line for r in spark.read.parquet(f"{root}/graph_lines.parquet").collect()]
    got = {r.id: r.distance for r in plans.shortest_paths(spark, root).collect()}
    assert got == brute_force(texts)
    hops = {r.id: r.hops for r in plans.hop_distances(spark, root).collect()}
    assert hops == brute_force(texts, unit=True)


def test_reachable_counts_brute_force(spark):
    texts = ["1\t0|1|2,5,3,1,", "2\tMAX|0|4,1,", "3\tMAX|0|2,1,1,1,", "7\tMAX|1|7,1,", "8\tMAX|1|9,2,"]
    v, e = parse_graph(lines_df(spark, texts))
    got = sorted(tuple(r) for r in ops.reachable_counts(v, e).collect())
    assert got == [(1, 3, 2), (7, 0, 0), (8, 1, 1)]


def test_export_round_trips(spark, scratch_dir):
    root = data_root("sf0.01")
    exported = plans.graph_export(spark, root)
    path = f"{scratch_dir}/export"
    exported.select("line").write.text(path)
    again_v, again_e = parse_graph(read_text_lines(spark, path))
    assert ops.frontier_size(again_v).first().n == 0
    before = {r.id: r.distance for r in plans.shortest_paths(spark, root).collect()}
    after = {r.id: r.distance for r in ops.shortest_paths(again_v, again_e).collect()}
    assert before == after


def test_job_resumes_from_written_rounds(spark, scratch_dir):
    src = f"{scratch_dir}/in"
    lines_df(spark, SMALL).write.parquet(src)
    work = f"{scratch_dir}/work"
    with pytest.raises(ops.RoundLimitExceeded):
        plans.run_shortest_paths(spark, src, work, f"{scratch_dir}/out", max_rounds=1)
    assert plans._completed_round(spark, work) == 1
    final = {r.id: r.distance for r in plans.run_shortest_paths(spark, src, work, f"{scratch_dir}/out").collect()}
    assert final == {1: 0, 2: 2, 3: 1, 4: 3, 5: None}
    lines = sorted(r.value for r in spark.read.text(f"{scratch_dir}/out").collect())
    assert "4\t3|2|" in lines and "5\tMAX|0|" in lines


def reach_brute_force(texts):
    """Per frontier vertex: distinct reachable vertices (not itself) and the farthest BFS level."""
    adj, sources = defaultdict(set), []
    for t in texts:
        vid, rest = t.split("\t", 1)
        d, s, edges = rest.split("|", 2)
        toks = [x for x in edges.split(",") if x]
        for i in range(0, len(toks) - 1, 2):
            adj[int(vid)].add(int(toks[i]))
        if s == "1":
            sources.append(int(vid))
    out = {}
    for src in sources:
        dist, frontier = {src: 0}, [src]
        while frontier:
            nxt = []
            for v in frontier:
                for u in adj[v]:
                    if u not in dist:
                        dist[u] = dist[v] + 1
                        nxt.append(u)
            frontier = nxt
        others = [h for v, h in dist.items() if v != src]
        out[src] = (len(others), max(others, default=0))
    return out


def test_reachable_counts_match_bfs_on_test_graph(spark):
    root = data_root("sf0.01")
    texts = [r.line for r in spark.read.parquet(f"{root}/graph_lines.parquet").collect()]
    got = {r.source: (r.reachable, r.max_hops) for r in plans.reachable_counts(spark, root).collect()}
    assert got == reach_brute_force(texts)


def test_reachable_counts_of_long_chains(spark):
    # Made-up chain long enough to merge the seen tables several times.
    n = 12
    texts = [f"{i}\t{'0|1|' if i in (0, 5) else 'MAX|0|'}{i + 1},1," for i in range(n)] + [f"{n}\tMAX|0|"]
    v, e = parse_graph(lines_df(spark, texts))
    got = sorted(tuple(r) for r in ops.reachable_counts(v, e).collect())
    assert got == [(0, n, n), (5, n - 5, n - 5)]


def test_chain_is_one_component(spark):
    links = spark.range(1, 60).select(F.col("id").alias("high"), (F.col("id") - 1).alias("low"))
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(1, 60)}


def brute_routes(texts):
    """Bellman-Ford over whole routes: cheapest, then shortest, then smallest read backwards."""
    edges, best = [], {}
    for text in texts:
        vid, rest = text.split("\t")
        distance, state, targets = rest.split("|")
        numbers = [int(x) for x in targets.split(",") if x]
        edges += [(int(vid), dst, w) for dst, w in zip(numbers[::2], numbers[1::2])]
        if state == "1" and distance != "MAX":
            best[int(vid)] = (int(distance), 1, (int(vid),))
    changed = True
    while changed:
        changed = False
        for src, dst, weight in edges:
            if src in best:
                distance, hops, back = best[src]
                offer = (distance + weight, hops + 1, (dst, *back))
                if dst not in best or offer < best[dst]:
                    best[dst], changed = offer, True
    return {vid: (distance, list(back[::-1])) for vid, (distance, _, back) in best.items()}


def test_routes_match_whole_route_search(spark):
    # Made-up roads with ties, a free cycle, a downhill edge and a negative cycle out of reach.
    tricky = ["1\t0|1|2,1,3,1,4,2,", "2\tMAX|0|4,1,5,3,", "3\tMAX|0|4,1,1,-1,", "4\tMAX|0|5,0,", "5\tMAX|0|4,0,6,-7,", "7\t9|1|6,1,",
              "8\tMAX|0|9,-1,", "9\tMAX|0|8,-1,1,5,", "10\tMAX|1|1,1,"]
    got = {r.id: (r.distance, r.route) for r in ops.shortest_routes(*parse_graph(lines_df(spark, tricky))).collect()}
    assert got == brute_routes(tricky)
    root = data_root("sf0.01")
    texts = [r.line for name in ("graph_lines", "road_lines") for r in spark.read.parquet(f"{root}/{name}.parquet").collect()]
    got = {r.id: (r.distance, r.route) for r in plans.shortest_path_routes(spark, root).collect()}
    assert got == brute_routes(texts)


def test_components_match_union_find(spark):
    root = data_root("odd")
    _, edges = plans.graph(spark, root)
    ids = {r.id for r in plans.graph_degree_stats(spark, root).collect()}
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for edge in edges.collect():
        low, high = sorted((find(edge.src), find(edge.dst)))
        parent[high] = low
    assert {r.id: r.component for r in plans.graph_components(spark, root).collect()} == {i: find(i) for i in ids}


def test_unreached_frontier_is_exported_as_expanded(spark, scratch_dir):
    lines_df(spark, ["1\t0|1|2,4,", "3\tMAX|1|2,1,", "5\tMAX|2|"]).write.parquet(f"{scratch_dir}/graph_lines.parquet")
    got = {r.id: r.line for r in plans.graph_export(spark, scratch_dir).collect()}
    assert got == {1: "1\t0|2|2,4,", 2: "2\t4|2|", 3: "3\tMAX|2|2,1,", 5: "5\tMAX|0|"}


def test_edges_of_a_hub_lie_in_several_tasks(spark):
    hub = spark.range(1000).select(F.lit(7).cast("bigint").alias("src"), F.col("id").alias("dst"), F.lit(1).cast("bigint").alias("weight"))
    hubs = ops.hub_parts(hub.union(hub.select("dst", "src", "weight")), part_edges=100)
    assert [tuple(r) for r in hubs.collect()] == [(7, 11)]
    edges, table = ops.spread_edges(hub, hubs, 8)
    assert edges.count() == 1000
    assert edges.select(F.spark_partition_id()).distinct().count() > 1
    drop_work_table(spark, table)


def test_rounds_send_no_table_through_the_driver(spark, capsys):
    ids = spark.range(100).selectExpr("id", "id AS distance", "1 AS state", "1 AS parts")
    edges = spark.range(100).selectExpr("id AS src", "0 AS part", "id + 1 AS dst", "1L AS weight")
    recent = ids.selectExpr("id", "distance", "1 AS round")
    plans_of_a_round = [
        ops.improvements(ids, edges, ids, recent), ops._current(ids, recent, 1), ops.with_edge_targets(ids, edges)
    ]
    for plan in plans_of_a_round:
        plan.explain()
        shown = capsys.readouterr().out
        assert "SortMergeJoin" in shown and "Broadcast" not in shown


def exact_ranks(ids, edges, damping=0.85):
    """The ranks as the solution of a dense linear system."""
    place, n = {v: i for i, v in enumerate(ids)}, len(ids)
    follow = np.zeros((n, n))
    for src, dst in edges:
        follow[place[dst], place[src]] += 1
    leaving = follow.sum(0)
    follow = np.where(leaving > 0, follow / np.maximum(leaving, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - damping * follow, np.full(n, (1 - damping) / n))))


@pytest.mark.parametrize("part_edges", [3, 100_000])
def test_pagerank_solves_its_equations(spark, part_edges):
    # A hub, a self-loop, repeated edges, a ring apart, targets without a line and vertices without edges.
    edges = [(0, i) for i in range(1, 12)] + [(i, 0) for i in range(1, 9)] + [(3, 3), (4, 5), (4, 5), (4, 6), (5, 99)]
    edges += [(20, 21), (21, 22), (22, 20)]
    ids = [*range(12), 20, 21, 22, 50, 99]
    vertices = spark.createDataFrame([(i,) for i in ids if i != 99], "id bigint")
    got = ops.pagerank(vertices, spark.createDataFrame(edges, "src bigint, dst bigint"), part_edges=part_edges)
    ranks, want = {r.id: r.rank for r in got.collect()}, exact_ranks(ids, edges)
    assert ranks.keys() == want.keys() and sum(ranks.values()) == pytest.approx(1, rel=1e-6)
    assert all(ranks[i] == pytest.approx(want[i], rel=1e-3) for i in ids)


def test_pagerank_of_the_link_graph(spark):
    root = data_root("sf0.01")
    vertices, edges = plans.graph(spark, root)
    links = [(r.src, r.dst) for r in edges.collect()]
    ids = sorted({r.id for r in vertices.select("id").collect()} | {dst for _, dst in links})
    ranks, want = {r.id: r.rank for r in plans.graph_pagerank(spark, root).collect()}, exact_ranks(ids, links)
    assert ranks.keys() == want.keys()
    assert all(ranks[i] == pytest.approx(want[i], rel=1e-3) for i in ids)


def test_pagerank_of_an_empty_graph(spark):
    edges = spark.createDataFrame([], "src bigint, dst bigint")
    assert ops.pagerank(spark.createDataFrame([], "id bigint"), edges).count() == 0
    lone = ops.pagerank(spark.createDataFrame([(1,), (2,)], "id bigint"), edges).collect()
    assert sorted((r.id, r.rank) for r in lone) == [(1, pytest.approx(0.5)), (2, pytest.approx(0.5))]


def test_pagerank_rounds_do_not_grow_with_the_graph(spark, monkeypatch):
    # A hundred equal parts, in each of which half the traffic ends at a vertex that links only to itself.
    part = [(0, 0)] + [(i, j) for i in range(1, 40) for j in (0, 40)]
    edges = [(src + 41 * k, dst + 41 * k) for k in range(100) for src, dst in part]
    rounds, measured = [], ops.saved_measured

    def counted(rows, *measures):
        rounds.append(1)
        return measured(rows, *measures)

    monkeypatch.setattr(ops, "saved_measured", counted)
    got = ops.pagerank(spark.range(4100), spark.createDataFrame(edges, "src bigint, dst bigint"))
    want = exact_ranks(range(41), part)
    assert all(r.rank == pytest.approx(want[r.id % 41] / 100, rel=1e-3) for r in got.collect())
    assert len(rounds) <= 30
