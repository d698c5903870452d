"""Naive reference implementations of graph metrics over an edge list of source, target and weight."""

from collections import defaultdict

import numpy as np

from tests.support.compare import group_rows


def solve_per_graph(edges: list[dict], keys, solver) -> list[dict]:
    return [
        dict(zip(keys, key)) | row
        for key, graph in group_rows(edges, *keys).items()
        for row in solver(graph)
    ]


def get_nodes(edges: list[dict]) -> list:
    return sorted(
        {edge[endpoint] for edge in edges for endpoint in ("source", "target")}
    )


def exact_pagerank(edges: list[dict]) -> list[dict]:
    nodes = get_nodes(edges)
    transitions = np.zeros((len(nodes), len(nodes)))
    for edge in edges:
        transitions[nodes.index(edge["source"]), nodes.index(edge["target"])] += edge[
            "weight"
        ]
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return [{"node": node, "pagerank": float(rank)} for node, rank in zip(nodes, ranks)]


def shortest_path_lengths(start, pairs: list[tuple]) -> dict:
    hops, queue = {start: 0}, [start]
    for node in queue:
        for source, target in pairs:
            if source == node and target not in hops:
                hops[target] = hops[node] + 1
                queue.append(target)
    return hops


def exact_closeness(edges: list[dict]) -> list[dict]:
    nodes = get_nodes(edges)
    pairs = [(edge["source"], edge["target"]) for edge in edges]
    rows = []
    for node in nodes:
        hops = [
            distance
            for distance in shortest_path_lengths(node, pairs).values()
            if distance
        ]
        closeness = (
            sum(1 / distance for distance in hops) / (len(nodes) - 1) if hops else 0.0
        )
        rows.append(
            {
                "node": node,
                "reachable": len(hops),
                "max_hops": max(hops, default=None),
                "closeness": closeness,
            }
        )
    return rows


def exact_components(links: list[dict]) -> list[dict]:
    nodes = {link["source"] for link in links}
    pairs = [
        (link["source"], link["target"]) for link in links if link["target"] in nodes
    ]
    reachable = {
        node: shortest_path_lengths(node, pairs + [pair[::-1] for pair in pairs])
        for node in nodes
    }
    return [
        {"node": node, "component": min(members), "size": len(members)}
        for node, members in reachable.items()
    ]


def modularity(edges: list[dict], community: dict) -> float:
    total_weight = sum(edge["weight"] for edge in edges)
    internal_weight = 0
    volumes = defaultdict(int)
    for edge in edges:
        internal_weight += edge["weight"] * (
            community[edge["source"]] == community[edge["target"]]
        )
        for endpoint in ("source", "target"):
            volumes[community[edge[endpoint]]] += edge["weight"]
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )
