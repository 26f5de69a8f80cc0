"""Find passages of a benchmark in documents, by five-word shingles that no near copy can lack.

A passage whose similarity to an item reaches the threshold lacks only so many of the item's
shingles. Of slightly more than that many, it holds at least one. These, the item's marks,
are looked up at every word of the documents, and the text around each mark found is
searched for the run of shingles most like the item. So no near copy is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))  # the rest of ASCII parts words
HASH_BASE = 0x9E3779B97F4A7C15
SHINGLE_WORDS = 5
WORDS_AT_ONCE = 1 << 13  # short texts are searched together
ITEMS_AT_ONCE = 20_000  # a larger benchmark takes several passes over the documents


class WordHashes:
    """64-bit hashes of all words of a text at once, from prefix sums of a polynomial over its bytes."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def of(self, text: str) -> np.ndarray:
        data = np.frombuffer(f" {text.lower()} ".encode().translate(WORD_BYTES), np.uint8)
        if data.size > self.powers.size:
            exponents = np.full(2 * data.size, 1, np.uint64)
            self.powers, self.inverses = (
                np.multiply.accumulate(np.where(np.arange(exponents.size) > 0, np.uint64(base), exponents))
                for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
            )
        edges = np.flatnonzero(np.diff(data != 32, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        sums = data * self.powers[: data.size]
        np.cumsum(sums, out=sums)
        return mix((sums[ends - 1] - sums[starts - 1]) * self.inverses[starts])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others, in place."""
    for shift, factor in ((32, 0xBF58476D1CE4E5B9), (29, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(32)
    return values


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One 64-bit hash for every run of `size` words."""
    count = max(0, words.size - size + 1)
    sums = np.zeros(count, np.uint64)
    for i in range(size):
        sums *= np.uint64(HASH_BASE)
        sums += words[i : i + count]
    return mix(sums)


def best_run(shingles: np.ndarray, wanted: np.ndarray, counts: np.ndarray, threshold: float) -> tuple[float, int]:
    """The highest similarity of a run of shingles to an item, and the run's start; (0.0, 0) below the threshold.

    `wanted` holds the item's distinct shingles in order and `counts` how often each occurs.
    The similarity is the shared over the total weight, a shingle weighing as much as it
    occurs. The best run starts and ends with a shingle of the item, so only those are tried.
    """
    total = int(counts.sum())
    kinds = np.minimum(np.searchsorted(wanted, shingles), wanted.size - 1)
    places = np.flatnonzero(wanted[kinds] == shingles)
    kinds = kinds[places]
    # An occurrence is shared unless the run holds as many earlier ones as the item has.
    order = np.argsort(kinds, kind="stable")
    earlier = np.arange(order.size) - counts[kinds[order]]
    full = (earlier >= 0) & (kinds[order[earlier]] == kinds[order])
    surplus_from = np.full(places.size, -1)
    surplus_from[order[full]] = places[order[earlier[full]]]
    ends = np.searchsorted(places, places + int(total / threshold) + 1)
    within = np.minimum(ends - np.arange(places.size), total) / total  # no run from here is more similar
    best, first = 0.0, 0
    for i in np.flatnonzero(within >= threshold).tolist():
        if within[i] <= best:
            continue
        start, run = places[i], slice(i, ends[i])
        shared = np.cumsum(surplus_from[run] < start)
        similarity = shared / (total + places[run] - start + 1 - shared)
        if similarity.max() > best:
            best, first = float(similarity.max()), int(start)
    return (best, first) if best >= threshold else (0.0, 0)


class BenchmarkIndex:
    """The shingles of the items, and the marks of each: its rarest shingles, as many as a near copy cannot lack."""

    def __init__(self, items: list[tuple[int, str]], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError(f"the threshold must be above 0 and at most 1: {threshold}")
        self.threshold = threshold
        hashes = WordHashes()
        self.items = []  # id, distinct shingles in order, how often each occurs
        self.short: dict[int, dict[int, list[int]]] = {}  # by number of words: the hash of a whole item, and its items
        for item_id, text in items:
            words = hashes.of(text or "")
            found = shingle_hashes(words)
            if found.size:
                self.items.append((item_id, *np.unique(found, return_counts=True)))
            elif words.size:
                whole = shingle_hashes(words, words.size)
                self.short.setdefault(words.size, {}).setdefault(int(whole[0]), []).append(len(self.items))
                self.items.append((item_id, whole[:0], np.zeros(0, np.int64)))
        nothing = np.zeros(0, np.uint64)
        known, holders = np.unique(np.concatenate([nothing, *(x[1] for x in self.items)]), return_counts=True)
        marks, owners = [nothing], [np.zeros(0, np.int64)]
        for number, (_, wanted, counts) in enumerate(self.items):
            total = int(counts.sum())
            if not total:
                continue
            lacking = total - max(1, math.ceil(threshold * total - 1e-9))
            rarest = np.argsort(holders[np.searchsorted(known, wanted)], kind="stable")
            enough = int(np.searchsorted(np.cumsum(counts[rarest]), lacking, side="right")) + 1
            marks.append(wanted[rarest[:enough]])
            owners.append(np.full(enough, number))
        self.marks, self.owners = np.concatenate(marks), np.concatenate(owners)
        order = np.argsort(self.marks, kind="stable")
        self.marks, self.owners = self.marks[order], self.owners[order]
        bits = min(24, self.marks.size.bit_length() + 8)
        self.shift = np.uint64(64 - bits)
        self.maybe = np.zeros(1 << bits, bool)  # by the first bits of a shingle: whether a mark begins so
        self.maybe[self.marks >> self.shift] = True

    def search(self, texts: list[np.ndarray]) -> dict[tuple[int, int], tuple[float, int]]:
        """{(text number, item number): (similarity, first word)} of the best passages at or above the threshold."""
        ends = np.cumsum([t.size for t in texts])
        shingles = shingle_hashes(np.concatenate(texts))
        at = np.flatnonzero(self.maybe[shingles >> self.shift])
        low, high = (np.searchsorted(self.marks, shingles[at], side=side) for side in ("left", "right"))
        numbers = np.searchsorted(ends, at, side="right")
        real = (low < high) & (at + SHINGLE_WORDS <= ends[numbers])  # no shingle spans two texts
        places: dict[tuple[int, int], list[int]] = {}
        for place, number, a, b in zip(*(x[real].tolist() for x in (at, numbers, low, high))):
            for item in self.owners[a:b].tolist():
                places.setdefault((number, item), []).append(place)
        best = {}
        for (number, item), found in places.items():
            _, wanted, counts = self.items[item]
            longest = int(counts.sum() / self.threshold) + 1
            start, end = int(ends[number]) - texts[number].size, int(ends[number]) - SHINGLE_WORDS + 1
            first = max(start, found[0] - longest)
            around = shingles[first : min(end, found[-1] + longest)]
            similarity, run = best_run(around, wanted, counts, self.threshold)
            if similarity:
                best[number, item] = similarity, first + run - start
        for size, items in self.short.items():
            whole = shingle_hashes(np.concatenate(texts), size)
            for place in np.flatnonzero(np.isin(whole, np.array([*items], np.uint64))).tolist():
                number = int(np.searchsorted(ends, place, side="right"))
                if place + size <= ends[number]:
                    for item in items[int(whole[place])]:
                        best.setdefault((number, item), (1.0, place - int(ends[number]) + texts[number].size))
        return best


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    threshold: float = 0.8,
) -> DataFrame:
    """Every (document, item) where the document holds the item or a near copy of it.

    Returns (<id_col>, <item_col>, similarity, first_word): the highest similarity of a
    passage to the item, at least `threshold`, and the passage's position in words. An
    item of fewer than five words is one shingle and must occur as it is; one without words
    never matches. Null texts count as empty.
    Repeated document rows give repeated results. Nothing is shuffled: each text is
    searched where it is read, for ITEMS_AT_ONCE items at a time.
    """
    id_type = documents.schema[id_col].dataType.simpleString()
    item_type = benchmark.schema[item_col].dataType.simpleString()
    columns = f"id {id_type}, item {item_type}, similarity double, first_word bigint"
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    passes = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = None
    for number in range(passes):
        share = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number)
        index = BenchmarkIndex([tuple(r) for r in share.collect()], threshold)

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            own, hashes = index, WordHashes()
            for batch in batches:
                ids, texts = batch.columns
                rows, items_found, similarity, first = [], [], [], []
                for at, part in _word_batches(texts, hashes):
                    for (t, item), (score, word) in sorted(own.search(part).items()):
                        rows.append(at + t)
                        items_found.append(own.items[item][0])
                        similarity.append(score)
                        first.append(word)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(rows, pa.int64())),
                        pa.array(items_found, _arrow_type(item_type)),
                        pa.array(similarity, pa.float64()),
                        pa.array(first, pa.int64()),
                    ],
                    names=["id", "item", "similarity", "first_word"],
                )

        part = documents.select(F.col(id_col), F.col(text_col)).mapInArrow(search, columns)
        found = part if found is None else found.union(part)
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def _arrow_type(name: str) -> pa.DataType:
    return {"string": pa.string(), "int": pa.int32()}.get(name, pa.int64())


def _word_batches(texts: pa.Array, hashes: WordHashes) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Word hashes of the texts, in lists of about WORDS_AT_ONCE words or one longer text, with the first text's number."""
    part: list[np.ndarray] = []
    words = first = 0
    for i, text in enumerate(texts):
        part.append(hashes.of(text.as_py() or ""))
        words += part[-1].size
        if words >= WORDS_AT_ONCE:
            yield first, part
            part, words, first = [], 0, i + 1
    if part:
        yield first, part


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns."""
    leaks = find_benchmark_passages(documents, benchmark, threshold=threshold)
    held = leaks.select(F.col("doc_id").alias("leaking_id")).distinct()
    return documents.join(held, documents["doc_id"].eqNullSafe(held["leaking_id"]), "left_anti")
