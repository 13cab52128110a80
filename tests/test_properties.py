"""Property tests: Spark results against small Python models on random inputs."""

import heapq
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.functions.text import java_split
from millrace.functions.weblog import referrer_domain
from millrace.operators import graph as gops
from millrace.operators import numbers, text
from millrace.sources.graph import format_graph, parse_graph

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def java_split_model(s: str, d: str) -> list[str]:
    """Java's String.split with limit 0 for a one-character literal delimiter."""
    parts = s.split(d)
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if s != "" and all(p == "" for p in parts):
        return []
    return parts


def referrer_model(r: str) -> str:
    if len(r) < 8:
        return r
    s = r.replace('"', "").replace("http://", "").replace("https://", "")
    i = s.find("/")
    return s[:i] if i > 0 else s


texts = st.text(alphabet=st.sampled_from(["a", "B", "\t", " ", "é", ":", "/"]), max_size=12)


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=8))
def test_java_split_matches_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(java_split(F.col("s"), "\t")).collect()]
    assert got == [java_split_model(v, "\t") for v in values]


referrers = st.text(alphabet=st.sampled_from(['"', "h", "t", "p", "s", ":", "/", "a", ".", "-", "8"]), max_size=20)


@SETTINGS
@given(st.lists(referrers, min_size=1, max_size=8))
def test_referrer_domain_matches_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "r string")
    got = [r[0] for r in df.select(referrer_domain("r")).collect()]
    assert got == [referrer_model(v) for v in values]


@SETTINGS
@given(
    st.lists(st.integers(min_value=-(2**31), max_value=2**31 - 1) | st.sampled_from([0, 0, 0, 7]), min_size=1, max_size=60),
    st.integers(min_value=1, max_value=6),
    st.integers(min_value=1, max_value=5),
)
def test_ranked_sort_is_a_permutation(spark, values, ranges, chunk):
    df = spark.createDataFrame([(v,) for v in values], "value int")
    positions, n = numbers.value_positions(df, "value", partitions=ranges)
    ranked = numbers.expand_positions(positions, "value", chunk_rows=chunk).orderBy("position").collect()
    assert n == len(values)
    assert [r.position for r in ranked] == list(range(1, len(values) + 1))
    assert [r.value for r in ranked] == sorted(values)


@SETTINGS
@given(st.lists(st.lists(texts, min_size=1, max_size=3), min_size=1, max_size=5), st.integers(min_value=1, max_value=5))
def test_word_count_independent_of_partitions(spark, docs, parts):
    rows = [(f"d{i}", j, line) for i, lines in enumerate(docs) for j, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file string, offset bigint, line string").repartition(parts)
    got = {r.word: r.n for r in text.word_count(df).collect()}
    want = Counter(w for _, _, line in rows for w in java_split_model(line, "\t"))
    assert got == dict(want)


def graph_lines(n, edges, sources, first=0):
    """Lines of a graph whose ids count from ``first``."""
    out = []
    for v in range(n):
        es = "".join(f"{d + first},{w}," for s, d, w in edges if s == v)
        head = "0|1|" if v in sources else "MAX|0|"
        out.append(f"{v + first}\t{head}{es}")
    return out


def dijkstra(n, edges, sources):
    adj = defaultdict(list)
    nodes = set(range(n))
    for s, d, w in edges:
        adj[s].append((d, w))
        nodes.add(d)
    dist = {s: 0 for s in sources}
    heap = [(0, s) for s in sources]
    while heap:
        d, v = heapq.heappop(heap)
        if d > dist.get(v, float("inf")):
            continue
        for u, w in adj[v]:
            if d + w < dist.get(u, float("inf")):
                dist[u] = d + w
                heapq.heappush(heap, (d + w, u))
    return {v: dist.get(v) for v in nodes}


graphs = st.integers(min_value=1, max_value=8).flatmap(
    lambda n: st.tuples(
        st.just(n),
        st.lists(st.tuples(st.integers(0, n - 1), st.integers(0, n + 1), st.integers(1, 20)), max_size=20),
        st.sets(st.integers(0, n - 1), min_size=1, max_size=2),
    )
)


@settings(SETTINGS, max_examples=4)
@given(st.lists(graphs, min_size=5, max_size=10))
def test_shortest_paths_match_dijkstra(spark, parts):
    """Several random graphs side by side, so that one run of the loop checks them all."""
    texts_ = [line for i, part in enumerate(parts) for line in graph_lines(*part, first=100 * i)]
    df = spark.createDataFrame([("g", i, t) for i, t in enumerate(texts_)], "file string, offset bigint, line string")
    v, e = parse_graph(df)
    got = {r.id: r.distance for r in gops.shortest_paths(v, e).collect()}
    assert got == {100 * i + id_: d for i, part in enumerate(parts) for id_, d in dijkstra(*part).items()}
    again_v, again_e = parse_graph(format_graph(v.select("id", "distance", "state"), v).withColumn("file", F.lit("g")))
    assert sorted(tuple(r) for r in again_e.collect()) == sorted(tuple(r) for r in e.collect())
