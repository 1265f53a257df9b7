"""Brute-force Python models of the graph queries, for small test graphs."""

from __future__ import annotations

from collections import defaultdict


def edge_set(graph: dict[int, list[int]]) -> set[tuple[int, int]]:
    return {(a, c) for a, refs in graph.items() for c in refs if c is not None}


def closed_pairs(graph: dict[int, list[int]]) -> set[tuple[int, int]]:
    e = edge_set(graph)
    out = defaultdict(set)
    for a, b in e:
        out[a].add(b)
    return {(a, c) for a, c in e if any(c in out.get(b, ()) for b in out[a])}


def triplets(graph):
    e = edge_set(graph)
    out = defaultdict(set)
    for a, b in e:
        out[a].add(b)
    return {(a, b, c) for a, b in e for c in out.get(b, ()) if (a, c) in e}


def two_hop_pairs(graph):
    e = edge_set(graph)
    out = defaultdict(set)
    for a, b in e:
        out[a].add(b)
    return {(a, c) for a, b in e for c in out.get(b, ())}


def components(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def strongly_connected(nodes, edges):
    """Tarjan's algorithm: node -> smallest id of its component."""
    index, low, on_stack, stack, result = {}, {}, set(), [], {}
    out = defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    counter = [0]

    def visit(v):
        work = [(v, iter(out[v]))]
        index[v] = low[v] = counter[0]
        counter[0] += 1
        stack.append(v)
        on_stack.add(v)
        while work:
            node, it = work[-1]
            advanced = False
            for w in it:
                if w not in index:
                    index[w] = low[w] = counter[0]
                    counter[0] += 1
                    stack.append(w)
                    on_stack.add(w)
                    work.append((w, iter(out[w])))
                    advanced = True
                    break
                if w in on_stack:
                    low[node] = min(low[node], index[w])
            if advanced:
                continue
            work.pop()
            if work:
                low[work[-1][0]] = min(low[work[-1][0]], low[node])
            if low[node] == index[node]:
                members = []
                while True:
                    w = stack.pop()
                    on_stack.discard(w)
                    members.append(w)
                    if w == node:
                        break
                label = min(members)
                for m in members:
                    result[m] = (label, len(members))

    for n in nodes:
        if n not in index:
            visit(n)
    return result


def pagerank(nodes, edges, d=0.85, iterations=500):
    nodes = sorted(nodes)
    n = len(nodes)
    out = defaultdict(set)
    for a, b in edges:
        if a != b:
            out[a].add(b)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(iterations):
        dangling = sum(rank[v] for v in nodes if not out[v])
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for a in nodes:
            for b in out[a]:
                new[b] += d * rank[a] / len(out[a])
        rank = new
    return rank
