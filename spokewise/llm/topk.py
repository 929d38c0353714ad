"""Exact top-k search by inner product, with a ball tree per shard.

Vectors are dealt to shards, and each shard builds a ball tree once: every node has
a centre and a radius, so no vector in it can score above
``query . centre + |query| * radius``. The trees are stored, each shard's rows behind
its nodes. Queries first meet one shard, which gives each of them a k-th score to
beat. Then they are sent to the stored trees in blocks of a fixed size. A task goes
through its shards one after another, opens the nodes with the highest bound first,
drops the queries whose current k-th score a node can't reach, and takes those scores
along to its next shard. So vectors are shuffled once, however many queries there are.

Components are whole numbers, ``floor(scale * x)``, so scores are exact (up to
2**53) and ties go to the smaller id. Vectors that are null, empty or hold a
null or a non-finite component take no part, nor do rows without an id; only
vectors of equal length are compared. Of rows that repeat an id the smallest
vector counts. A query is never its own answer. Empty tables give an empty
result and other columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.session import run_folder

LEAF_ROWS = 256
SHARD_ROWS = 8_192
#: Queries that go through the trees together, sent to every task.
BLOCK_ROWS = 32_768
#: Queries of a block whose scores are worked out together.
QUERY_ROWS = 1_024
TREE = "width int, shard int, node int, id long, v array<double>, radius double, children array<int>"


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, v): usable vectors, scaled and rounded down."""
    wide = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    largest = float(np.finfo(float).max)
    usable = F.col("id").isNotNull() & (F.size("x") > 0) & F.forall(
        "x", lambda x: F.coalesce(x.between(-largest, largest), F.lit(False)))
    return rows.select(F.col(id_col).alias("id"), wide.alias("x")).where(usable).select(
        "id", F.transform("x", lambda x: F.floor(x * scale).cast("double")).alias("v"))


def ball_tree(vectors: np.ndarray) -> list[tuple]:
    """Nodes as (centre, radius, row numbers of a leaf or None, children or None); the root is first."""
    nodes: list[tuple] = [()]
    todo = [(0, np.arange(len(vectors)))]
    while todo:
        place, members = todo.pop()
        own = vectors[members]
        centre = own.mean(axis=0)
        away = np.linalg.norm(own - centre, axis=1)
        radius = away.max() * (1 + 1e-9) + 1e-6
        if len(members) <= LEAF_ROWS:
            nodes[place] = (centre, radius, members, None)
            continue
        # Split halfway along the line between two far members.
        far = own[away.argmax()]
        other = own[np.linalg.norm(own - far, axis=1).argmax()]
        order = np.argsort(own @ (other - far), kind="stable")
        halves = members[order[:len(order) // 2]], members[order[len(order) // 2:]]
        children = len(nodes), len(nodes) + 1
        nodes[place] = (centre, radius, None, children)
        nodes += [(), ()]
        todo += zip(children, halves, strict=True)
    return nodes


class Best:
    """The k best answers so far of each query, none below the query's floor."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int):
        self.ids, self.queries, self.floors, self.k = ids, queries, floors, k
        self.norms = np.linalg.norm(queries, axis=1)
        self.scores = np.full((len(ids), k), -np.inf)
        self.answers = np.full((len(ids), k), np.iinfo(np.int64).max)

    def reached(self) -> np.ndarray:
        """The score that a new answer of each query must have at least."""
        return np.maximum(self.scores[:, -1], self.floors)

    def search(self, nodes: list[tuple], ids: np.ndarray, vectors: np.ndarray) -> None:
        """Look through one shard."""
        def entry(node: int) -> tuple:
            centre, radius = nodes[node][:2]
            bounds = self.queries @ centre + self.norms * radius
            return -bounds.max(initial=-np.inf), node, bounds

        queue = [entry(0)]
        while queue:
            _, node, bounds = heappop(queue)
            # An equal score may still win by its id. The margin covers rounding.
            open_ = np.flatnonzero(bounds + 1e-9 * np.abs(bounds) + 1e-6 >= self.reached())
            _, _, members, children = nodes[node]
            if len(open_) and members is not None:
                self._merge(open_, ids[members], self.queries[open_] @ vectors[members].T)
            elif len(open_):
                for child in children:
                    heappush(queue, entry(child))

    def rows(self) -> pa.RecordBatch:
        row, place = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_pydict({
            "query_id": self.ids[row], "vec_id": self.answers[row, place],
            "score": self.scores[row, place].astype(np.int64)})

    def _merge(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores[self.ids[rows][:, None] == ids[None, :]] = -np.inf
        better = (scores >= self.reached()[rows][:, None]) & (scores > -np.inf)
        for i in np.flatnonzero(better.any(axis=1)):
            row, new = rows[i], better[i]
            all_scores = np.r_[self.scores[row], scores[i, new]]
            all_ids = np.r_[self.answers[row], ids[new]]
            order = np.lexsort((all_ids, -all_scores))[:self.k]
            self.scores[row], self.answers[row] = all_scores[order], all_ids[order]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.Table]]:
    """The rows of each shard, which follow one another, as width, shard and table."""
    key, held = None, []
    for batch in batches:
        keys = np.stack([batch.column(name).to_numpy() for name in ("width", "shard")], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
        for start, end in pairwise(cuts):
            if start == end:
                continue
            new = tuple(keys[start].tolist())
            if held and new != key:
                yield *key, pa.Table.from_batches(held)
                held = []
            key = new
            held.append(batch.slice(start, end - start))
    if held:
        yield *key, pa.Table.from_batches(held)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard's tree: a row per node with its centre as ``v``, then the leaves' vectors."""
    for width, shard, rows in _shards(batches):
        ids, vectors = rows["id"].to_numpy(), _matrix(rows["v"], width)
        nodes = ball_tree(vectors)
        leaves = [(number, node[2]) for number, node in enumerate(nodes) if node[2] is not None]
        order = np.concatenate([members for _, members in leaves])
        size = len(nodes) + len(order)
        everything = np.concatenate([[node[0] for node in nodes], vectors[order]])
        tree = pa.table({
            "width": np.full(size, width, np.int32), "shard": np.full(size, shard, np.int32),
            "node": np.r_[np.arange(len(nodes)), np.repeat([n for n, _ in leaves], [len(m) for _, m in leaves])].astype(np.int32),
            "id": pa.array([None] * len(nodes) + ids[order].tolist(), pa.int64()),
            "v": pa.ListArray.from_arrays(np.arange(0, size * width + 1, width, dtype=np.int32), everything.ravel()),
            "radius": pa.array([node[1] for node in nodes] + [None] * len(order), pa.float64()),
            "children": pa.array([node[3] for node in nodes] + [None] * len(order), pa.list_(pa.int32()))})
        yield from tree.to_batches(max_chunksize=10_000)


def _tree(rows: pa.Table, width: int) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Nodes, ids and vectors of a stored shard."""
    count = rows["id"].null_count
    values, place = _matrix(rows["v"], width), rows["node"].to_numpy()[count:]
    radius, children = rows["radius"][:count].to_pylist(), rows["children"][:count].to_pylist()
    nodes = []
    for number in range(count):
        members = None if children[number] else slice(*np.searchsorted(place, [number, number + 1]))
        nodes.append((values[number], radius[number], members, children[number]))
    return nodes, rows["id"][count:].to_numpy(), values[count:]


def _first_scores(queries: DataFrame, trees: DataFrame, k: int) -> DataFrame:
    """Queries with ``floor``, their k-th best score in the first shard of the commonest width."""
    widths = trees.where("shard = 0").groupBy("width").count().orderBy(F.desc("count"), "width").limit(1).collect()
    if not widths:
        return queries.withColumn("floor", F.lit(float("-inf")))
    width = widths[0].width
    rows = trees.where((F.col("shard") == 0) & (F.col("width") == width)).toArrow()
    first = queries.sparkSession.sparkContext.broadcast(_tree(rows, width))  # SHARD_ROWS vectors, more or less

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), QUERY_ROWS):
                part = pa.Table.from_batches([batch.slice(start, QUERY_ROWS)])
                best = Best(part["id"].to_numpy(), _matrix(part["v"], width), np.full(len(part), -np.inf), k)
                best.search(*first.value)
                yield from part.append_column("floor", pa.array(best.scores[:, -1])).to_batches()

    same = F.col("width") == width
    return queries.where(same).mapInArrow(search, "width int, id long, v array<double>, floor double").unionByName(
        queries.where(~same).withColumn("floor", F.lit(float("-inf"))))


def _answers(asked: pa.Table, trees: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of one block of queries."""
    blocks: dict[int, list[tuple]] = {}
    for width in asked["width"].unique().to_pylist():
        own = asked.filter(pc.equal(asked["width"], width))
        blocks[width] = [(part["id"].to_numpy(), _matrix(part["v"], width), part["floor"].to_numpy())
                         for part in (own.slice(start, QUERY_ROWS) for start in range(0, len(own), QUERY_ROWS))]
    shared = trees.sparkSession.sparkContext.broadcast(blocks)  # BLOCK_ROWS queries, more or less

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[Best]] = {}
        for width, _, rows in _shards(batches):
            if width in shared.value:
                tree = _tree(rows, width)
                for best in found.setdefault(width, [Best(*block, k) for block in shared.value[width]]):
                    best.search(*tree)
        for best in (best for group in found.values() for best in group):
            yield best.rows()

    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return trees.mapInArrow(search, "query_id long, vec_id long, score long").withColumn(
        "rank", F.row_number().over(first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_k(rows: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k best vectors of ``rows`` for each query.

    ``is_query`` picks the queries among the rows, by column ``id``. Queries
    with fewer than k others get them all.
    """
    spark = rows.sparkSession
    path = f"{run_folder(spark, 'nearest-vectors')}/answers"
    vectors = whole_vectors(rows, id_col, vector_col, scale).groupBy("id").agg(F.min("v").alias("v")).select(
        F.size("v").alias("width"), "id", "v").checkpoint()
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    # A task takes several shards of a large table, so that fewer answers have to be merged.
    parts = min(shards, 4 * spark.sparkContext.defaultParallelism)
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    trees = dealt.repartitionById(parts, F.col("shard") % parts).sortWithinPartitions("width", "shard").mapInArrow(
        _plant, TREE).checkpoint()
    queries = vectors.where(is_query)
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    asked = _first_scores(queries, trees, k).withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks))).checkpoint()
    for block in range(blocks):
        _answers(asked.where(F.col("block") == block).toArrow(), trees, k).write.mode("append").parquet(path)
    return spark.read.parquet(path)
