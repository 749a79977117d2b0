"""Vectorized graph algorithms that run within a single task on a bounded subset of the edges."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]


def _stack_columns(table: pa.Table, *names: str) -> pa.ChunkedArray:
    return pa.chunked_array([chunk for name in names for chunk in table[name].chunks])


def _positions(values: pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set=value_set).to_numpy()


def _adjacency(
    a: np.ndarray, b: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a CSR adjacency list: a flat array of neighbours and each node's offsets into it."""
    src = np.concatenate([a, b])
    dst = np.concatenate([b, a])
    return dst[np.argsort(src)], np.append(
        0, np.cumsum(np.bincount(src, minlength=num_nodes))
    )


def _traversal_order(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return each node's position in an ordering that keeps most neighbours close together.

    This is a preorder traversal of a BFS spanning forest. Smaller subtrees are visited first so
    that they stay close to their parent.
    """
    neighbours, offsets = (values.tolist() for values in _adjacency(a, b, num_nodes))
    subtree_sizes = [0] * num_nodes
    children = [[] for _ in range(num_nodes)]
    roots = []
    for root in range(num_nodes):
        if not subtree_sizes[root]:
            subtree_sizes[root], queue = 1, [root]
            roots.append(root)
            for node in queue:
                for neighbour in neighbours[offsets[node] : offsets[node + 1]]:
                    if not subtree_sizes[neighbour]:
                        subtree_sizes[neighbour] = 1
                        children[node].append(neighbour)
                queue += children[node]
            for node in reversed(queue):
                subtree_sizes[node] += sum(
                    subtree_sizes[child] for child in children[node]
                )
    preorder, stack = [], roots
    while stack:
        preorder.append(stack.pop())
        stack += sorted(
            children[preorder[-1]], key=subtree_sizes.__getitem__, reverse=True
        )
    return np.argsort(preorder)


def _chunk_batches(batches: Batches, limit: int) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        while num_rows + len(batch) >= limit:
            yield pa.Table.from_batches([*buffer, batch[: limit - num_rows]])
            buffer = []
            batch = batch[limit - num_rows :]
            num_rows = 0
        buffer.append(batch)
        num_rows += len(batch)
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _contract_edges(edges: pa.Table, ordered: bool) -> pa.Table:
    endpoints = pa.table(
        {
            "rank": _stack_columns(edges, "rank_a", "rank_b"),
            "node": _stack_columns(edges, "a", "b"),
        }
    )
    ranked = endpoints.group_by(["rank", "node"], use_threads=False).aggregate([])
    nodes = ranked.sort_by([("rank", "ascending"), ("node", "ascending")])[
        "node"
    ].combine_chunks()
    a = _positions(edges["a"], nodes)
    b = _positions(edges["b"], nodes)
    is_local = np.bincount(a, minlength=len(nodes)) > 0
    position = (
        _traversal_order(a, b, len(nodes))
        if ordered
        else np.zeros(len(nodes), np.int64)
    )

    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    return pa.table(
        {
            "node": nodes,
            "root": nodes.take(root),
            "at_home": is_local,
            "place": position,
        }
    )


def merge_locally(batches: Batches, limit: int, ordered: bool) -> Batches:
    """Find the connected components within each chunk of at most ``limit`` edges.

    A node's ``root`` is the lowest-ranked node in its component. If ``ordered`` is set, ``place``
    is its position in a traversal that keeps neighbours close together.
    """
    for edges in _chunk_batches(batches, limit):
        yield from _contract_edges(edges, ordered).to_batches()


def search_locally(edges: pa.Table, seeds: pa.Table) -> pa.Table:
    """Run a multi-source BFS on one cell, from seeds already ``steps`` hops from a ``source``.

    The result has the schema of ``seeds`` and holds the minimum distance to each reached node,
    with ties broken by the smallest source.
    """
    if not (len(edges) and len(seeds)):
        return seeds
    nodes = pc.unique(
        pa.chunked_array(
            [*_stack_columns(edges, "a", "b").chunks, *seeds["node"].chunks]
        )
    )
    neighbours, offsets = _adjacency(
        *(_positions(edges[col], nodes) for col in "ab"), len(nodes)
    )
    seeds, sources = seeds.sort_by("steps"), pc.unique(seeds["source"]).sort()
    pending = _positions(seeds["node"], nodes)
    depths = seeds["steps"].to_numpy().astype(np.int64)

    # Pack (steps, source) into one integer so that the minimum compares steps first, then source.
    stride = len(sources)
    unreached = np.iinfo(np.int64).max
    costs = np.full(len(nodes), unreached)
    frontier = pending[:0]
    level = 0
    np.minimum.at(
        costs, pending, depths * stride + _positions(seeds["source"], sources)
    )
    while len(frontier) or len(pending):
        level = level + 1 if len(frontier) else depths[0]
        num_ready = np.searchsorted(depths, level, "right")
        frontier = np.union1d(frontier, pending[:num_ready])
        pending = pending[num_ready:]
        depths = depths[num_ready:]
        degree = offsets[frontier + 1] - offsets[frontier]
        idx = np.repeat(offsets[frontier + 1] - np.cumsum(degree), degree) + np.arange(
            degree.sum()
        )
        reached = neighbours[idx]
        new_costs = np.repeat(costs[frontier] + stride, degree)
        frontier = reached[new_costs < costs[reached]]
        np.minimum.at(costs, reached, new_costs)

    visited = np.flatnonzero(costs < unreached)
    result = {
        "node": nodes.take(visited),
        "steps": (costs[visited] // stride).astype(np.int32),
        "source": sources.take(costs[visited] % stride),
        "cell": pa.repeat(seeds["cell"][0], len(visited)),
    }
    return pa.table(result).select(seeds.column_names)
