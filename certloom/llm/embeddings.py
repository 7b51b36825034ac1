"""Near-duplicate vectors, searched through an inverted multi-index.

Each half of a unit vector has its own codebook; a pair of codewords is a cell of
a product grid, and every vector is filed in its nearest cell. A search visits
cells in the order of their distance from the query. How many it visits is set by
a trial: vectors turned to just the threshold angle must be found in the wanted
share of cases. All vectors in the visited cells are compared exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certloom.llm.common import hash_share, read_corpus, staged
from certloom.llm.components import connected_components

MIN_COSINE = 0.93
RECALL = 0.98
#: Vectors that the codebooks are fitted on.
SAMPLE = 20_000
#: Vectors on either side of one comparison of a cell; fuller cells are compared in parts.
PART = 1000


def unit_vectors(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Rows of length 1, filled with zeros up to ``dimensions``."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.asarray(lists.value_lengths(), int)
    rows = np.zeros((len(lists), dimensions))
    rows[np.arange(dimensions) < sizes[:, None]] = np.asarray(lists.flatten(), float)
    # Dividing by the largest component first keeps the squares of tiny and huge vectors in range.
    rows /= np.abs(rows).max(1, initial=0, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(x: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * x @ words.T + (words * words).sum(1)


def fit_codebook(x: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """Codewords by k-means; a codeword that loses all its vectors stays where it is."""
    words = x[rng.permutation(len(x))[:size]]
    for _ in range(rounds):
        nearest = _distances(x, words).argmin(1)
        filled, counts = np.unique(nearest, return_counts=True)
        sums = np.zeros_like(words)
        np.add.at(sums, nearest, x)
        words[filled] = sums[filled] / counts[:, None]
    return words


class MultiIndex(NamedTuple):
    first: np.ndarray
    second: np.ndarray
    visits: int

    def cells(self, x: np.ndarray, visits: int | None = None) -> np.ndarray:
        """The cells nearest to each row, nearest first.

        The cell of the i-th nearest first and j-th nearest second codeword comes
        after all i * j cells that are nearer in both, so only cells with
        i * j <= visits are looked at.
        """
        half = x.shape[1] // 2
        visits = min(visits or self.visits, len(self.first) * len(self.second))
        i, j = np.indices((len(self.first), len(self.second))).reshape(2, -1)
        i, j = np.stack([i, j])[:, (i + 1) * (j + 1) <= visits]
        a, b = _distances(x[:, :half], self.first), _distances(x[:, half:], self.second)
        by_a, by_b = a.argsort(1, kind="stable"), b.argsort(1, kind="stable")
        near = np.take_along_axis(a, by_a, 1)[:, i] + np.take_along_axis(b, by_b, 1)[:, j]
        order = near.argsort(1, kind="stable")[:, :visits]
        cells = by_a[:, i] * len(self.second) + by_b[:, j]
        return np.take_along_axis(cells, order, 1).astype(np.int32)


def fit_index(x: np.ndarray, codewords: int, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> MultiIndex:
    """Codebooks, and the number of visits that finds neighbours at the threshold with ``recall``."""
    rng, half = np.random.default_rng(0), x.shape[1] // 2
    index = MultiIndex(fit_codebook(x[:, :half], codewords, rng), fit_codebook(x[:, half:], codewords, rng), 1)
    queries = x[rng.permutation(len(x))[:2000]]
    aside = rng.normal(size=queries.shape)
    aside -= (aside * queries).sum(1, keepdims=True) * queries
    length = np.linalg.norm(aside, axis=1, keepdims=True)
    turned = min_cosine * queries + np.sqrt(1 - min_cosine**2) * aside / np.maximum(length, 1e-12)
    found = index.cells(queries, len(index.first) * len(index.second)) == index.cells(turned, 1)
    return index._replace(visits=int(np.quantile(found.argmax(1), recall, method="higher")) + 1)


def _usable(embedding: Column) -> Column:
    finite = F.forall(embedding, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda v: v != 0), F.lit(False))


def _parts(rows: Column) -> Column:
    return F.ceil(rows / PART)


def _search(distinct: DataFrame, index: MultiIndex, dimensions: int, min_cosine: float) -> DataFrame:
    """Rows (node, links, low): vectors linked to a node within a part of a cell, and a node it is connected to."""

    @F.arrow_udf("array<int>")
    def cells(vectors: pa.Array) -> pa.Array:
        found = index.cells(unit_vectors(vectors, dimensions))
        offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(offsets, found.ravel())

    def compare(table: pa.Table) -> pa.Table:
        filed = np.asarray(table["filed"])
        x, node, copies = unit_vectors(table["embedding"], dimensions), np.asarray(table["node"]), np.asarray(table["copies"])
        near = x[~filed] @ x[filed].T >= min_cosine
        near &= node[~filed][:, None] != node[filed]
        # Every node takes the smallest node it is connected to within this part.
        low, none = node.copy(), np.iinfo(np.int64).max
        while True:
            before = low.copy()
            low[~filed] = np.minimum(low[~filed], np.where(near, low[filed], none).min(1, initial=none))
            low[filed] = np.minimum(low[filed], np.where(near, low[~filed][:, None], none).min(0, initial=none))
            if (low == before).all():
                break
        links = np.zeros(len(node), np.int64)
        links[~filed] = near @ copies[filed]
        # A filed vector finds the searcher itself unless its own search leaves out the searcher's cell.
        homes, visited = np.asarray(table["home"])[~filed], np.stack(table["visited"].filter(table["filed"]).to_pylist())
        for home in np.unique(homes):
            missed = (visited != home).all(1)
            links[np.flatnonzero(filed)[missed]] += copies[~filed][homes == home] @ near[homes == home][:, missed]
        used = (links > 0) | (low != node)
        return pa.table({"node": node[used], "links": links[used], "low": low[used]})

    cell = ["label", "size", "cell"]
    visits = distinct.withColumns({"size": F.size("embedding"), "visited": cells("embedding")})
    visits = visits.select("*", F.posexplode("visited").alias("turn", "cell"))
    visited = F.when(F.col("turn") == 0, F.col("visited")).alias("visited")
    visits = staged(visits.select(*cell, "turn", "node", F.col("visited")[0].alias("home"), visited), "cell-visits")
    sizes = visits.groupBy(*cell).agg(_parts(F.count("*")).alias("query_parts"), _parts(F.count_if(F.col("turn") == 0)).alias("filed_parts"))
    # A cell in which nothing is filed has nothing to compare with.
    visits = visits.join(staged(sizes.where("filed_parts > 0"), "cell-sizes"), cell)
    turn = F.xxhash64("node")
    queries = visits.select(
        *cell, "node", "home", "visited", F.lit(False).alias("filed"), F.pmod(turn, "query_parts").alias("query_part"),
        F.explode(F.expr("sequence(0, filed_parts - 1)")).alias("filed_part"),
    )
    filed = visits.where("turn = 0").select(
        *cell, "node", "home", "visited", F.lit(True).alias("filed"),
        F.explode(F.expr("sequence(0, query_parts - 1)")).alias("query_part"),
        F.pmod(turn, "filed_parts").alias("filed_part"),
    )
    both = queries.unionByName(filed).join(distinct.select("node", "embedding", "copies"), "node")
    return both.groupBy(*cell, "query_part", "filed_part").applyInArrow(compare, "node bigint, links bigint, low bigint")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> DataFrame:
    """Rows (vec_id, n_links, component_id) for every row (vec_id, embedding, label).

    Vectors with the same label whose cosine is at least ``min_cosine`` are
    linked. Equal vectors are searched for once. Vectors that are null, empty or
    zero, that hold null or non-finite components, or that have no label link with
    nothing; vectors of different lengths are never compared. ``component_id`` is
    the smallest vec_id reachable over links. Rows that repeat a vec_id count as
    vectors of their own.
    """
    usable = vectors.where(_usable(F.col("embedding")) & F.col("label").isNotNull())
    distinct = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    distinct = staged(distinct, "distinct-vectors")
    count, dimensions = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    rest = vectors.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not count:
        return rest

    chosen = distinct.where(hash_share(F.lit("codebook"), F.col("node")) < SAMPLE / count).select("embedding").toArrow()
    sample = unit_vectors((chosen if len(chosen) else distinct.select("embedding").limit(1).toArrow())["embedding"], dimensions)
    index = fit_index(sample, int(np.clip((count / 256) ** 0.5, 4, 256)), min_cosine, recall)

    found = staged(_search(distinct, index, dimensions, min_cosine), "vector-links")
    roots = connected_components(found, "node", "low").withColumnRenamed("node", "linked")
    links = found.groupBy(F.col("node").alias("counted")).agg(F.sum("links").alias("links"))
    groups = distinct.join(links, F.col("node") == F.col("counted"), "left").join(roots, F.col("node") == F.col("linked"), "left")
    groups = groups.select(
        F.col("label").alias("group_label"),
        F.col("embedding").alias("group_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("component_id"),
    )
    same = (F.col("label") == F.col("group_label")) & (F.col("embedding") == F.col("group_embedding"))
    out = vectors.select("vec_id", "label", "embedding").join(groups, same, "left")
    return out.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def near_duplicate_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every vector; one vector of each group is kept."""
    groups = near_duplicate_vectors(read_corpus(spark, root, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
