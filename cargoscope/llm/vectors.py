"""Approximate nearest neighbours: a small-world graph per shard, its answers merged."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoscope.llm.common import stored

LINKS = 16          # neighbours per node and layer; the lowest layer has twice as many
LAYER = 16          # how many times smaller each layer is than the one below
SHARD_ROWS = 20_000  # in larger graphs, a beam of 96 finds too few: 0.92 of the neighbours among 20,000 random vectors, 0.82 among 50,000
QUERY_ROWS = 20_000


def _distances(vectors: np.ndarray, at: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distances of each query to its own candidates, less the query's own square; inf for -1."""
    near = vectors[at]
    found = np.einsum("qcd,qcd->qc", near, near - 2 * queries[:, None, :])
    found[at < 0] = np.inf
    return found


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes that a walk over ``links`` finds, and their distances, for all queries at once.

    Each step visits the nearest unvisited node of every query's beam and takes in
    those of its neighbours that the query hasn't met yet, until a beam has no
    unvisited node left. So no node comes twice, however distances tie. Free places hold -1.
    """
    beam = np.full((len(queries), width), -1)
    beam[:, :entry.shape[1]] = entry[:, :width]
    far = _distances(vectors, beam, queries)
    seen = beam < 0
    live = np.arange(len(queries))
    met = np.zeros((len(queries), len(vectors) + 1), bool)  # the last column stands for -1
    met[live[:, None], beam] = True
    met[:, -1] = True
    while len(live):
        waiting = np.where(seen[live], np.inf, far[live])
        at = waiting.argmin(axis=1)
        go = np.isfinite(waiting[np.arange(len(live)), at])
        live, at = live[go], at[go]
        seen[live, at] = True
        new = links[beam[live, at]]
        new = np.where(met[live[:, None], new], -1, new)
        met[live[:, None], new] = True
        distance = np.concatenate([far[live], _distances(vectors, new, queries[live])], axis=1)
        nodes, visited = np.concatenate([beam[live], new], axis=1), np.concatenate([seen[live], new < 0], axis=1)
        best = np.argpartition(distance, width - 1, axis=1)[:, :width]
        row = np.arange(len(live))[:, None]
        beam[live], far[live], seen[live] = nodes[row, best], distance[row, best], visited[row, best]
    order = far.argsort(axis=1)
    row = np.arange(len(queries))[:, None]
    return np.where(np.isfinite(far[row, order]), beam[row, order], -1), far[row, order]


def _spread(vectors: np.ndarray, nodes: np.ndarray, near: np.ndarray, count: int) -> np.ndarray:
    """Of each node's candidates (nearest first, -1: none) up to ``count`` that lie in different directions.

    A candidate nearer to one already taken than to the node is passed over, and only fills what stays free.
    """
    own = vectors[nodes]
    points = vectors[near]
    to_node = np.where(near < 0, np.inf, ((points - own[:, None, :]) ** 2).sum(axis=2))
    between = (points ** 2).sum(axis=2)
    between = between[:, :, None] + between[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
    taken = np.zeros(near.shape, bool)
    for i in range(near.shape[1]):
        hidden = (taken[:, :i] & (between[:, i, :i] < to_node[:, i, None])).any(axis=1)
        taken[:, i] = np.isfinite(to_node[:, i]) & ~hidden & (taken.sum(axis=1) < count)
    rank = np.where(taken, 0, 1) * near.shape[1] + np.arange(near.shape[1]) + np.where(near < 0, 2 * near.shape[1], 0)
    order = rank.argsort(axis=1)[:, :count]
    found = np.take_along_axis(near, order, axis=1)
    return np.pad(found, ((0, 0), (0, count - found.shape[1])), constant_values=-1)


def build_layers(vectors: np.ndarray, width: int = 64) -> list[np.ndarray]:
    """Neighbour arrays from the lowest layer to the highest; layer k holds the first n / 16^k nodes.

    Nodes must be in random order. Each layer takes in nodes in batches no larger
    than what it holds: a batch looks for its place from the layers above, links to
    what it finds and to its own members, and is linked back.
    """
    layers: list[np.ndarray] = []
    sizes = [len(vectors)]
    while sizes[-1] > 4 * LAYER:
        sizes.append(sizes[-1] // LAYER)
    for depth, size in reversed(list(enumerate(sizes))):
        count = LINKS * (2 if depth == 0 else 1)
        links = np.full((size, count), -1)
        done = 0
        while done < size:
            batch = np.arange(done, min(size, done + max(64, min(done, 1024))))
            own = vectors[batch]
            inside = (own ** 2).sum(axis=1) - 2 * own @ own.T
            np.fill_diagonal(inside, np.inf)
            k = min(count, len(batch) - 1)
            near = batch[np.argpartition(inside, k - 1, axis=1)[:, :k]] if k > 0 else np.zeros((len(batch), 0), int)
            if done:
                entry = descend(vectors, layers, own) if layers else np.zeros((len(batch), 1), int)
                found, _ = beam_search(vectors, links, own, entry, width)
                near = np.concatenate([found, near], axis=1)
            distance = _distances(vectors, near, own)
            near = np.take_along_axis(near, distance.argsort(axis=1), axis=1)
            links[batch] = _spread(vectors, batch, near, count)
            _link_back(vectors, links, batch, count)
            done = int(batch[-1]) + 1
        layers.insert(0, links)
    return layers


def _link_back(vectors: np.ndarray, links: np.ndarray, batch: np.ndarray, count: int) -> None:
    """Let the neighbours of new nodes know them too, keeping the best ``count`` of each."""
    source = np.repeat(batch, links.shape[1])
    target = links[batch].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    nodes, first, many = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, many)
    new = np.full((len(nodes), min(int(many.max(initial=0)), 4 * count)), -1)
    fits = place < new.shape[1]
    new[np.repeat(np.arange(len(nodes)), many)[fits], place[fits]] = source[fits]
    new[(new[:, :, None] == links[nodes][:, None, :]).any(axis=2)] = -1
    near = np.concatenate([links[nodes], new], axis=1)
    near = np.take_along_axis(near, _distances(vectors, near, vectors[nodes]).argsort(axis=1), axis=1)
    links[nodes] = _spread(vectors, nodes, near[:, :3 * count], count)


def descend(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Good nodes to start from: the best found layer by layer from the top."""
    entry = np.zeros((len(queries), 1), int)
    for links in reversed(layers):
        entry, _ = beam_search(vectors, links, queries, entry, 4)
    return entry


def _lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component, so that the nearest to a query has the largest inner product.

    Vectors filled up to the length of the longest would do; the component is what
    the filling lacks of that length. A query's own component is the length.
    Distances are the same, but one very long vector doesn't drown the others' in rounding.
    """
    squares = (vectors ** 2).sum(axis=1)
    longest = squares.max(initial=0)
    return np.c_[vectors, squares / (np.sqrt(longest) + np.sqrt(longest - squares))].astype(np.float32)


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null or empty, no null or non-finite component, not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def flatten(layers: list[np.ndarray]) -> pa.ListArray:
    """One flat array per node: its neighbours in the lowest layer, then in each higher one that holds it."""
    sizes = np.zeros(len(layers[0]), np.int64)
    for links in layers:
        sizes[:len(links)] += links.shape[1]
    start = np.cumsum(sizes) - sizes
    flat, skip = np.empty(sizes.sum(), np.int32), 0
    for links in layers:
        flat[start[:len(links), None] + skip + np.arange(links.shape[1])] = links
        skip += links.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.r_[start, sizes.sum()], pa.int32()), pa.array(flat))


def unflatten(column: pa.ListArray) -> list[np.ndarray]:
    """The layers that ``flatten`` was given."""
    sizes, flat = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    start = np.cumsum(sizes) - sizes
    layers, skip, count = [], 0, 2 * LINKS
    while n := np.count_nonzero(sizes > skip):
        layers.append(flat[start[:n, None] + skip + np.arange(count)])
        skip, count = skip + count, LINKS
    return layers


def _build(group: pa.Table, width: int) -> pa.Table:
    """The graph of one shard, a row per node."""
    group = group.take(pa.array(np.random.default_rng(0).permutation(group.num_rows)))
    links = flatten(build_layers(_lifted(_matrix(group["vector"])), width))
    return pa.table({"shard": group["shard"], "place": np.arange(group.num_rows), "ids": group["ids"], "vector": group["vector"], "links": links})


def _search(graph: pa.Table, asked: pa.Table, neighbours: int, width: int) -> pa.Table:
    """The best answers of one shard to a block of queries."""
    answers = {"query_id": [np.zeros(0, np.int64)], "vec_id": [np.zeros(0, np.int64)], "score": [np.zeros(0)]}
    if graph.num_rows and asked.num_rows:
        graph = graph.sort_by("place")
        exact, layers, ids = _matrix(graph["vector"]), unflatten(graph["links"].combine_chunks()), graph["ids"].combine_chunks()
        lifted, queries, names = _lifted(exact), _matrix(asked["vector"]), asked["id"].to_numpy()
        length = np.sqrt((exact ** 2).sum(axis=1).max())
        for at in range(0, len(queries), 1024):
            own = queries[at:at + 1024]
            start = np.c_[own, np.full(len(own), length)].astype(np.float32)
            found, _ = beam_search(lifted, layers[0], start, descend(lifted, layers[1:], start), max(width, neighbours + 1))
            row, column = np.nonzero(found >= 0)
            node = found[row, column]
            copies = ids.take(pa.array(node))
            many = copies.value_lengths().to_numpy()
            query, vec = np.repeat(names[at + row], many), copies.flatten().to_numpy()
            score = np.repeat(np.einsum("ij,ij->i", exact[node], own[row]), many)
            order = np.lexsort((vec, -score, query))
            order = order[query[order] != vec[order]]
            place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
            for name, values in zip(answers, (query, vec, score)):
                answers[name].append(values[order[place < neighbours]])
    return pa.table({name: np.concatenate(parts) for name, parts in answers.items()})


def nearest(embeddings: DataFrame, queries: Column, neighbours: int = 20, *, key: str = "vec_id", vector: str = "embedding",
            width: int = 96, shard_rows: int = SHARD_ROWS, least_shards: int = 8, block_rows: int = 20_000) -> DataFrame:
    """For every row where ``queries`` holds, its ``neighbours`` of largest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The candidates are all rows with another key. The search is approximate (a
    wider beam of ``width`` finds more), but scores are exact, in double precision,
    with ties to the smaller key. Vectors that aren't ``usable`` and rows with a
    null key take no part; all others have the same number of components. Repeated
    rows count once. Of a query key with several vectors, the smallest is searched.

    Equal vectors share one node, which keeps as many of their smallest keys as
    an answer can hold, so copies cost nothing and none is missed. Nodes are dealt
    at random to shards of about ``shard_rows`` at most; each shard's graph is built
    in one task and stored as flat arrays. Queries go to every shard in blocks of
    about ``block_rows``, and the shards' answers are merged.
    """
    rows = embeddings.filter(F.col(key).isNotNull() & usable(F.col(vector))).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), queries.alias("asks"))
    first = rows.select("id", "vector").distinct().withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).filter(F.col("place") <= neighbours + 1)
    nodes = stored(first.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), "vectors")
    asked = stored(rows.filter("asks").groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    shards = max(least_shards, -(-nodes.count() // shard_rows))
    blocks = asked.count() // block_rows + 1

    def build(group: pa.Table) -> pa.Table:
        return _build(group, width)

    def search(graph: pa.Table, block: pa.Table) -> pa.Table:
        return _search(graph, block, neighbours, width)

    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64(F.element_at("ids", 1)), F.lit(shards)).cast("int"))
    index = stored(dealt.groupBy("shard").applyInArrow(
        build, "shard int, place long, ids array<long>, vector array<double>, links array<int>"), "vector-index")
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("shard", "block")
    parts = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).groupBy("shard", "block")
    found = graphs.cogroup(parts).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
