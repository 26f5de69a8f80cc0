"""Ranked lexical search of a whole corpus for a set of queries, scoring equal documents once.

A document matters to the queries only through its bag: how often it holds each of their
words, and its length class. Documents with equal bags form one class; every class is
scored once, and the members of the best classes are then listed by id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planwright.session import cut_lineage

QUERIES_AT_ONCE = 2000  # queries searched in one pass over the documents
ADDENDS_AT_ONCE = 1 << 20  # (word of a class, query) pairs added up at a time
LAST_ID = (1 << 63) - 1  # stands for a null id, which comes last

#: Letters and digits stay (A-Z in lower case), as does everything outside ASCII; the rest separates terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order: runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(TERM_BYTES).split()


def rank_documents(
    documents: DataFrame,
    queries: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_col: str = "item_id",
    query_text_col: str = "text",
    top: int = 50,
) -> DataFrame:
    """The `top` best documents of every query, as (<query_col>, rank, <id_col>, score).

    A score adds, over the query's distinct terms, the term's weight (the rarer, the higher)
    times how often the document holds it, damped by repetition and document length; all
    arithmetic is in whole numbers. Equal scores rank by ascending id (an integer), a null
    id last. Only scores above 0 are listed, so a query without known terms has no rows.

    Null and empty texts have no term and do not count as documents. Query rows that share an
    id are one query with the terms of all of them. Repeated document rows are listed each.
    The queries, not the documents, are held in memory, QUERIES_AT_ONCE at a time.
    """
    texts = documents.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_col).alias("query"), F.col(query_text_col).alias("text"))
    passes = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    found = None
    for number in range(passes):
        share = asked.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == number)
        wanted: dict[object, set[bytes]] = {}
        for query, text in share.toLocalIterator():
            wanted.setdefault(query, set()).update(terms((text or "").encode()))
        part = _search(texts, wanted, top)
        ids = [*wanted]
        names = documents.sparkSession.createDataFrame(
            [(i, query) for i, query in enumerate(ids)], f"number int, query {asked.schema['query'].dataType.simpleString()}"
        )
        part = part.join(F.broadcast(names), "number").select("query", "rank", "doc", "score")
        found = part if found is None else found.union(part)
    return found.withColumnsRenamed({"query": query_col, "doc": id_col})


def _search(texts: DataFrame, wanted: dict[object, set[bytes]], top: int) -> DataFrame:
    """(number, rank, doc, score) for the queries in the order of `wanted`."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
    bags = cut_lineage(texts.mapInArrow(_count_terms(vocabulary), "doc bigint, n bigint, bag binary"))
    documents, total = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, count in bags.select("bag").mapInArrow(_count_holders, "term int, n bigint").groupBy("term").agg(F.sum("n")).collect():
        holders[term] = count
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()]

    length = F.expr(f"50 + (50 * n * {documents}L) div {max(total, 1)}L")
    members = bags.where(F.length("bag") > 0).select("doc", length.alias("length"), "bag")
    classes = members.groupBy("length", "bag").agg(F.min(F.coalesce("doc", F.lit(LAST_ID))).alias("first"))
    scored = classes.mapInArrow(
        _score(vocabulary, weights, [*wanted.values()], top), "number int, score bigint, first bigint, length bigint, bag binary"
    )
    # The first members of the `top` best classes already fill the list, so no other class can enter it.
    order = Window.partitionBy("number").orderBy(F.desc("score"), "first")
    best = cut_lineage(scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top).drop("place"))

    # Hashes of the best classes keep all other documents, and the window all but `top` members, out of the shuffle.
    inside = Window.partitionBy("length", "bag").orderBy(F.asc_nulls_last("doc"))
    mark = F.xxhash64("length", "bag").alias("mark")
    marks = F.broadcast(best.select(mark).distinct())  # at most `top` * QUERIES_AT_ONCE numbers
    listed = (
        members.join(marks, F.col("mark") == mark, "left_semi")
        .withColumn("place", F.row_number().over(inside))
        .where(F.col("place") <= top)
    )
    final = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return (
        best.join(listed, ["length", "bag"])
        .select("number", "doc", "score", F.row_number().over(final).alias("rank"))
        .where(F.col("rank") <= top)
    )


def _count_terms(vocabulary: dict[bytes, int]):
    """Per document its number of terms, and its bag: the (term, count) pairs of the vocabulary in order, packed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, bags = [], []
            for text in batch.column(1).cast(pa.binary()):
                found = terms(text.as_py() or b"")
                held = Counter(map(vocabulary.get, found))
                held.pop(None, None)
                sizes.append(len(found))
                bags.append(np.array(sorted(held.items()), np.int32).tobytes())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "n", "bag"])

    return count


def _pairs(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The (term, count) rows of all bags together, and how many belong to each."""
    sizes = pc.binary_length(bags).to_numpy(zero_copy_only=False) // 8
    return np.frombuffer(b"".join(bags.to_pylist()), np.int32).reshape(-1, 2), sizes


def _count_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's documents hold each term."""
    held = np.zeros(0, np.int64)
    for batch in batches:
        more = np.bincount(_pairs(batch.column(0))[0][:, 0], minlength=held.size)
        more[: held.size] += held
        held = more
    known = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(known, pa.int32()), pa.array(held[known], pa.int64())], names=["term", "n"])


def _score(vocabulary: dict[bytes, int], weights: list[int], wanted: list[set[bytes]], top: int):
    """Score classes for all queries; each task passes on its `top` best classes per query."""
    asked = sorted((vocabulary[term], number) for number, held in enumerate(wanted) for term in held)
    askers = np.array([number for _, number in asked], np.int64)  # the queries of each term, term after term
    starts = np.searchsorted(np.array([term for term, _ in asked], np.int64), np.arange(len(vocabulary) + 1))
    weight = np.array(weights, np.int64)
    queries = len(wanted)

    def best_of(table: pa.Table) -> pa.Table:
        number, score, first = (table.column(i).to_numpy() for i in range(3))
        order = np.lexsort((first, -score, number))
        place = np.arange(order.size) - np.searchsorted(number[order], number[order])
        return table.take(pa.array(order[place < top]))

    def score_classes(lengths: np.ndarray, pairs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """One row per class, one column per query."""
        owner = np.repeat(np.arange(sizes.size), sizes)
        term, count = pairs[:, 0], pairs[:, 1].astype(np.int64)
        gain = weight[term] * (1_000_000_000 * count // (1000 * count + 20 * lengths[owner]))
        fan = starts[term + 1] - starts[term]
        ends = np.cumsum(fan)
        query = askers[np.arange(ends[-1] if ends.size else 0) + np.repeat(starts[term] - ends + fan, fan)]
        cells = np.repeat(owner, fan) * queries + query
        # sums of whole numbers far below 2**53 are exact in doubles
        sums = np.bincount(cells, np.repeat(gain, fan), sizes.size * queries)
        return sums.astype(np.int64).reshape(sizes.size, queries)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, floor = None, np.ones(queries, np.int64)
        for batch in batches:
            lengths, bags, firsts = batch.columns
            pairs, sizes = _pairs(bags)
            ends = np.cumsum(sizes)
            fans = np.concatenate([[0], np.cumsum(np.diff(starts)[pairs[:, 0]])])[ends] + np.arange(1, sizes.size + 1) * queries
            cuts = np.flatnonzero(np.diff(fans // ADDENDS_AT_ONCE, prepend=-1))
            for low, high in zip(cuts.tolist(), [*cuts[1:].tolist(), sizes.size]):
                part = slice(low, high)
                own = pairs[ends[low] - sizes[low] : ends[high - 1]]
                scores = score_classes(lengths.to_numpy()[part], own, sizes[part])
                row, number = np.nonzero(scores >= floor)
                at = pa.array(row + low)
                more = pa.table(
                    [pa.array(number, pa.int32()), pa.array(scores[row, number]), firsts.take(at), lengths.take(at), bags.take(at)],
                    names=["number", "score", "first", "length", "bag"],
                )
                kept = best_of(more if kept is None else pa.concat_tables([kept, more]).combine_chunks())
                held = np.bincount(kept.column(0).to_numpy(), minlength=queries)
                last = kept.column(1).to_numpy()[np.cumsum(held) - 1] if kept.num_rows else floor
                floor = np.where(held == top, last, 1)
        if kept is not None:
            yield from kept.to_batches()

    return score
