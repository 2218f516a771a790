"""The best documents for each query text by weighted shared terms, found exactly with two trees.

Terms are runs of letters and digits. A document is a point with one coordinate
per term, larger the more often the term occurs for the document's length. A
query is a point with the weights of its terms, larger the rarer a term is. The
score is their product. Both sides stand in trees of neighbouring points, and a
node holds the largest value of each coordinate below it. The product of two
nodes bounds every pair below them, so a pair of nodes is left out as a whole if
its bound stays under the weakest of the best scores so far of all its queries.

Spark deals out the documents; a task walks them block by block against one
block of queries and returns the best of each query, so its output is bounded.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrecon.llm.shared import cut
from loanrecon.sources.store import materialize, new_run_folder

#: Characters that part terms become spaces, A-Z become a-z. All bytes of other letters belong to terms.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Numbers in one task's table of documents and terms.
CELLS = 4_000_000
#: Texts taken apart at once.
SLICE = 500
#: Documents and queries below a node, from the top.
DOCUMENT_NODES = (256, 16)
QUERY_NODES = (32, 4)
VECTORS = "doc_id long, n long, terms array<int>, counts array<int>"
RANKED = "query int, doc_id long, score long"


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


def search(docs: DataFrame, items: DataFrame, k: int = 10, block: int = 500) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents above score 0 for each row of ``items``.

    Both tables have a ``text``; a null one has no terms, and columns not named here are ignored.
    Equal scores rank by ``doc_id``. Documents without id count in the statistics but are never
    returned. Every row of ``items`` is a query, repeated ids included. The driver reads
    ``block`` queries at a time, and all documents are searched for each block.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    found, queries = [], []
    for row in chain(items.select("item_id", F.col("text").cast("binary")).toLocalIterator(), [None]):
        if row:
            queries.append(row)
        if queries and (row is None or len(queries) == block):
            found.append(cut(_search_block(docs, queries, k, kind)))
            queries = []
    result = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for part in found:
        result = result.union(part)
    return result


def _search_block(docs: DataFrame, queries: list, k: int, kind: str) -> DataFrame:
    spark = docs.sparkSession
    asked = [Counter(terms_of(bytes(q["text"] or b""))) for q in queries]
    vocabulary = {t: n for n, t in enumerate(sorted(set().union(*asked)))}
    vectors = materialize(_vectors(docs, vocabulary), f"{new_run_folder(spark, 'search')}/vectors")
    total = vectors.agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held = dict(vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect())  # a row for each term of the queries
    rarity = [math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * held.get(n, 0) + 1))) for n in range(len(vocabulary))]
    points = np.zeros((len(queries), len(vocabulary)))
    for row, counts in enumerate(asked):
        for term, times in counts.items():
            points[row, vocabulary[term]] = times * rarity[vocabulary[term]]
    best = vectors.where("doc_id is not null").mapInArrow(_walk(points, total["docs"], total["terms"], k), RANKED)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ids = spark.createDataFrame([(n, q["item_id"]) for n, q in enumerate(queries)], f"query int, item_id {kind}")
    return ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Documents with any terms: their number, and which terms of the vocabulary occur how often."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                ids, texts = batch.slice(at, SLICE).columns
                words = [terms_of(t or b"") for t in texts.to_pylist()]
                sizes = np.fromiter(map(len, words), np.int64, len(words))
                terms = np.fromiter(map(vocabulary.get, chain.from_iterable(words), repeat(-1)), np.int64, int(sizes.sum()))
                cells = np.repeat(np.arange(len(words)), sizes) * len(vocabulary) + terms
                cells, counts = np.unique(cells[terms >= 0], return_counts=True)
                owner, term = np.divmod(cells, max(1, len(vocabulary)))
                ends = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(words)))].astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (term, counts)]
                rows = pa.RecordBatch.from_arrays([ids.cast(pa.int64()), pa.array(sizes), *lists], ["doc_id", "n", "terms", "counts"])
                yield rows.filter(pa.array(sizes > 0))

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(vectors, VECTORS)


def _nodes(points: np.ndarray, sizes: tuple[int, ...]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels of a tree from the top: the first point of each node, and the node's largest coordinates."""
    return [(starts := np.arange(0, len(points), size), np.maximum.reduceat(points, starts)) for size in sizes]


def _walk(queries: np.ndarray, n_docs: int, n_terms: int, k: int):
    """The function that finds each query's ``k`` best among the documents of a task."""
    # Queries with the same commonest term are mostly of one language; they stand side by side.
    order = np.argsort(np.where(queries > 0, queries, np.inf).argmin(1), kind="stable") if queries.size else np.arange(len(queries))
    rows = max(1, CELLS // max(1, queries.shape[1]))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = queries[order]
        tree = _nodes(points, QUERY_NODES) if points.size else []
        scores = np.zeros((len(points), k))
        ids = np.full((len(points), k), np.iinfo(np.int64).max)
        for batch in batches if points.size else ():
            for at in range(0, len(batch), rows):
                names, table = _table(batch.slice(at, rows), points.shape[1], n_docs, n_terms)
                _visit(points, tree, table, names, scores, ids)
        query, place = np.nonzero(scores)
        columns = [pa.array(order[query].astype(np.int32)), pa.array(ids[query, place]), pa.array(scores[query, place].astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return walk


def _table(batch: pa.RecordBatch, width: int, n_docs: int, n_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and points of documents, those with the same most frequent term side by side."""
    names, length = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (0, 1))
    sizes = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
    term, count = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in (2, 3))
    owner = np.repeat(np.arange(len(names)), sizes)
    # A term counts for less in a document that is longer than the average.
    damping = 25 + 75 * length * n_docs // n_terms
    table = np.zeros((len(names), width))
    table[owner, term] = 1_000_000_000 * count // (1000 * count + 8 * damping[owner])
    order = np.argsort(table.argmax(1), kind="stable")
    return names[order], table[order]


def _visit(queries: np.ndarray, tree: list, table: np.ndarray, names: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
    """Bring ``scores`` and ``ids``, the best of each query so far, up to date with a table of documents.

    Values are whole numbers, exact below 2**53. A bound equal to the weakest score does not
    prune, since a smaller id may still win the tie.
    """
    documents = _nodes(table, DOCUMENT_NODES)
    open_queries = np.ones((1, 1), bool)
    starts = (np.zeros(1, int), np.zeros(1, int))
    for (q_starts, q_most), (d_starts, d_most) in zip(tree, documents):
        weakest = np.maximum(1, np.minimum.reduceat(scores[:, -1], q_starts))
        parent = np.ix_(*(np.searchsorted(s, new, "right") - 1 for s, new in zip(starts, (q_starts, d_starts))))
        left = open_queries[parent]
        rows, columns = np.flatnonzero(left.any(1)), np.flatnonzero(left.any(0))
        open_queries = np.zeros_like(left)
        inner = np.ix_(rows, columns)
        bounds = q_most[rows] @ d_most[columns].T
        open_queries[inner] = left[inner] & (bounds >= weakest[rows, None])
        starts = (q_starts, d_starts)
    node_of = np.searchsorted(starts[0], np.arange(len(queries)), "right") - 1
    ends = np.r_[starts[1][1:], len(table)]
    most = documents[-1][1]
    for node in np.flatnonzero(open_queries.any(0)):
        rows = np.flatnonzero(open_queries[node_of, node])
        rows = rows[queries[rows] @ most[node] >= np.maximum(1, scores[rows, -1])]
        if not len(rows):
            continue
        part = slice(starts[1][node], ends[node])
        found = queries[rows] @ table[part].T
        better = (found >= np.maximum(1, scores[rows, -1:])).any(1)
        rows, found = rows[better], found[better]
        all_scores = np.hstack([scores[rows], found])
        all_ids = np.hstack([ids[rows], np.broadcast_to(names[part], found.shape)])
        first = np.lexsort((all_ids, -all_scores), axis=-1)[:, : scores.shape[1]]
        scores[rows], ids[rows] = np.take_along_axis(all_scores, first, 1), np.take_along_axis(all_ids, first, 1)
