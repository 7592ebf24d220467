"""Single-machine reference implementations of the graph algorithms, written for clarity rather than speed."""

import heapq
from collections import Counter, defaultdict


def build_adjacency(arcs):
    adjacency = defaultdict(set)
    for src, dst in arcs:
        adjacency[src].add(dst)
    return adjacency


def shortest_distances(adjacency, source):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node].difference(distances):
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def components(nodes, arcs):
    adjacency = build_adjacency(arcs)
    reachable = {node: shortest_distances(adjacency, node) for node in nodes}
    scc_members = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in nodes
    }
    return [(node, min(members), len(members)) for node, members in scc_members.items()]


def pagerank(nodes, arcs):
    adjacency = build_adjacency(arcs)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass = sum(scores[node] for node in nodes if not adjacency[node])
        contributions = Counter()
        for src, dst in arcs:
            contributions[dst] += scores[src] / len(adjacency[src])
        scores = {
            node: 0.15 / len(nodes)
            + 0.85 * (contributions[node] + dangling_mass / len(nodes))
            for node in nodes
        }
    return scores.items()


def label_propagation(nodes, arcs):
    adjacency = build_adjacency(arcs)
    labels = {node: node for node in nodes}
    for _ in range(10):
        votes = {
            node: Counter(labels[voter] for voter in adjacency[node] | {node})
            for node in nodes
        }
        labels = {
            node: min((-n, label) for label, n in votes[node].items())[1]
            for node in nodes
        }
    sizes = Counter(labels.values())
    return [(node, label, sizes[label]) for node, label in labels.items()]


def core_numbers(nodes, arcs):
    adjacency = build_adjacency(arcs)
    remaining, core, rows = set(nodes), 0, []
    while remaining:
        residual_degree, node = min(
            (len(adjacency[node] & remaining), node) for node in remaining
        )
        core = max(core, residual_degree)
        rows.append((node, len(adjacency[node]), core))
        remaining.remove(node)
    return rows


def min_cost_paths(weighted_arcs):
    adjacency = build_adjacency(arc[:2] for arc in weighted_arcs)
    queue = [
        (0, 0, node)
        for node in sorted(adjacency, key=lambda node: (-len(adjacency[node]), node))[
            :1
        ]
    ]
    best = {}
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in best:
            best[node] = (node, cost, hops)
            for src, dst, weight in weighted_arcs:
                if src == node:
                    heapq.heappush(queue, (cost + weight, hops + 1, dst))
    return best.values()


def betweenness(nodes, arcs):
    adjacency = build_adjacency(arcs)
    centrality = dict.fromkeys(nodes, 0.0)
    for source in nodes:
        depth = shortest_distances(adjacency, source)
        parents = {
            node: [
                neighbour
                for neighbour in adjacency[node]
                if depth[neighbour] < depth[node]
            ]
            for node in depth
        }
        path_counts, dependency = {}, Counter()
        for node in depth:
            path_counts[node] = (
                sum(path_counts[parent] for parent in parents[node]) or 1
            )
        for node in list(depth)[:0:-1]:
            for parent in parents[node]:
                dependency[parent] += (
                    path_counts[parent] / path_counts[node] * (1 + dependency[node])
                )
            centrality[node] += dependency[node] / len(nodes) / (len(nodes) - 1)
    return centrality


def suggest_links(arcs, weights, limit, min_common):
    adjacency = build_adjacency(arcs)
    rows = []
    for node, neighbours in adjacency.items():
        common_neighbours = {
            other: neighbours & adjacency[other]
            for other in adjacency.keys() - neighbours - {node}
        }
        ranking = sorted(
            (-sum(map(weights.get, common)), other)
            for other, common in common_neighbours.items()
            if len(common) >= min_common
        )
        rows += [
            (node, rank, other, -score)
            for rank, (score, other) in enumerate(ranking[:limit], start=1)
        ]
    return rows


def modularity(weighted_arcs, community_by_node):
    total_weight = sum(weight for _, _, weight in weighted_arcs)
    internal_weight = sum(
        weight
        for src, dst, weight in weighted_arcs
        if community_by_node[src] == community_by_node[dst]
    )
    volumes = Counter()
    for src, _, weight in weighted_arcs:
        volumes[community_by_node[src]] += weight
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )
