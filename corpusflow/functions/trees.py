"""Maximum spanning trees over scored heads, as needed to parse a sentence."""

from __future__ import annotations

ROOT = 0


def _cycles(heads: dict[int, int]) -> list[list[int]]:
    seen, found = {ROOT: ROOT}, []
    for start in heads:
        node, path = start, []
        while node in heads and node not in seen:
            seen[node] = start
            path.append(node)
            node = heads[node]
        if node in heads and seen[node] == start and node in path:
            found.append(path[path.index(node) :])
    return found


def best_heads(options: dict[int, dict[int, float]]) -> dict[int, int]:
    """A head for each node so that every node leads to ROOT and the summed scores are highest.

    ``options`` gives the possible heads of each node with their scores; nodes are positive. Every node
    takes its best head first. Nodes that form a cycle are then joined into one, which takes
    the head that costs it least, until no cycle is left. A cycle without any way out stays.
    """
    heads = {node: max(own, key=lambda h: (own[h], -h)) for node, own in options.items()}
    cycles = _cycles(heads)
    if not cycles:
        return heads
    above = max([*options, *(h for own in options.values() for h in own)])
    joined = {node: above + 1 + k for k, cycle in enumerate(cycles) for node in cycle}
    smaller: dict[int, dict[int, float]] = {}
    arcs: dict[tuple[int, int], tuple[int, int]] = {}
    for node, own in options.items():
        group = joined.get(node, node)
        for head, score in own.items():
            to = joined.get(head, head)
            if to == group:
                continue
            if node in joined:
                score -= own[heads[node]]
            if score > smaller.setdefault(group, {}).get(to, float("-inf")):
                smaller[group][to], arcs[group, to] = score, (node, head)
    for group in set(joined.values()) - set(smaller):
        smaller[group] = {ROOT: 0.0}
    for group, to in best_heads(smaller).items():
        if (group, to) in arcs:
            node, head = arcs[group, to]
            heads[node] = head
    return heads
