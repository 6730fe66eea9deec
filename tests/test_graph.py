import random
from collections import defaultdict

from linklake.jobs.names import alias_groups
from linklake.operators.graph import breadth_first_search, connected_components
from linklake.reports.identity import redirect_targets
from linklake.schemas import WEB_RESPONSES_SCHEMA
from tests.support import (
    assert_rows,
    make_df,
    make_response,
    collect_rows,
    read_table_rows,
)


def find_connected_components(edges):
    """Return the connected components of a graph as sets of nodes."""
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    components = set()
    while neighbours:
        component = set()
        frontier = {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - component
        components.add(frozenset(component))
    return components


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(400)] + [(1000, n) for n in range(1001, 1400)]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)]
    rng.shuffle(edges)
    # Limit the edges per task to force multiple iterations.
    components_df = connected_components(
        make_df(spark, edges, "left bigint, right bigint"), 20
    )

    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(components_df):
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(edges)


def test_alias_groups_match_reference_connected_components(dataset):
    links = read_table_rows(dataset[1], "link_feed")
    expected = []
    for group in find_connected_components(
        (("name", link["name"]), ("url", link["url"])) for link in links
    ):
        names = [value for node_type, value in group if node_type == "name"]
        summary = min(names), len(names), len(group) - len(names)
        expected += [(name, *summary) for name in names]
    assert_rows(alias_groups(*dataset), expected)


def test_breadth_first_search_finds_shortest_paths_in_cyclic_graph(spark):
    cycle_rows = [(n, -n, [(n + 1) % 12, n, 99]) for n in range(1, 12)]
    rows = [(0, 0, [1, 3]), *cycle_rows, (50, -50, [0]), (60, -60, [])]
    graph_df = spark.createDataFrame(rows, "node int, value int, targets array<int>")
    visited_df = breadth_first_search(
        graph_df, make_df(spark, [(0,), (0,), (60,), (77,)], "node int")
    )
    depths = {0: 0, 1: 1, 2: 2, 60: 0} | {n: n - 2 for n in range(3, 12)}
    assert_rows(visited_df, [(node, -node, depth) for node, depth in depths.items()])


def test_redirects_are_followed_up_to_thirty_hops(spark):
    chain = [
        make_response(f"u{n}", b"", moved_to=f"u{n - 1}" if n else None)
        for n in range(32)
    ]
    edge_cases = [
        make_response("loop", b"", moved_to="loop"),
        make_response("out", b"", moved_to="gone"),
    ]
    requests_df = make_df(
        spark, [("u0",), ("u30",), ("u31",), ("loop",), ("out",)], "url string"
    )
    assert_rows(
        redirect_targets(
            requests_df, make_df(spark, chain + edge_cases, WEB_RESPONSES_SCHEMA)
        ),
        [
            ("u0", "resolved", "u0", 0),
            ("u30", "resolved", "u0", 30),
            ("u31", "too_many", None, None),
            ("loop", "too_many", None, None),
            ("out", "unrecorded", "gone", 1),
        ],
    )
