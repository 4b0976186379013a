"""In-memory reference implementations of standard graph algorithms."""

from collections import defaultdict


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    return adjacency


def shortest_distances(start, adjacency):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def find_strong_components(edges):
    """Map each node with an outgoing edge to its strongly connected component."""
    forward = build_adjacency(edges)
    backward = build_adjacency((b, a) for a, b in edges)
    components = {}
    for node in forward:
        if node not in components:
            component = (
                shortest_distances(node, forward).keys()
                & shortest_distances(node, backward).keys()
            )
            components.update(dict.fromkeys(component, component))
    return components


def component_rows(components, column_names):
    """Return a (node, minimum member, size) row for each node in a component of two or more nodes."""
    return [
        dict(zip(column_names, (node, min(component), len(component))))
        for node, component in components.items()
        if len(component) > 1
    ]
