"""Toxicity of texts, judged by the most similar labelled examples.

Texts are compared by the cosine of TF-IDF vectors over telling features: words, and
five-letter pieces of words, that occur in toxic examples more or less often than chance
allows. The examples lie in an inverted index in blocks; a block is only opened while the
highest weights in it allow a similarity that the nearest examples so far do not reach, so
the neighbours found are exactly the nearest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planwright.session import cut_lineage

find_words = re.compile(r"[^\W\d_]+").findall
PIECE = 5
CACHED_WORDS = 400_000  # words whose features a task remembers before it starts afresh
BLOCK = 32  # examples per block of the index
FIRST_BLOCKS = 4  # blocks opened at first; then twice as many each time
ROUNDING = 1e-9


def word_features(word: str) -> set[str]:
    """The word itself and its pieces, both with the word's ends marked by spaces."""
    marked = f" {word} "
    return {marked, *(marked[i : i + PIECE] for i in range(len(marked) - PIECE + 1))}


class Features(dict):
    """Finds the telling features of texts; as a dict it gives those of a word, worked out once."""

    def __init__(self, numbers: dict[str, int]):
        super().__init__()
        self.numbers = numbers

    def __missing__(self, word: str) -> tuple[int, ...]:
        self[word] = found = tuple(sorted(self.numbers[x] for x in word_features(word) if x in self.numbers))
        return found

    def of(self, text: str) -> Counter:
        """How often each telling feature occurs in the text."""
        counts: Counter = Counter()
        for features, n in Counter(filter(None, map(self.__getitem__, find_words(text.lower())))).items():
            for feature in features:
                counts[feature] += n
        if len(self) > CACHED_WORDS:
            self.clear()
        return counts


class ExampleIndex:
    """Labelled examples as an inverted index with the highest weight of every feature in every block.

    `examples` holds (id, toxic, feature counts); `rates` how many labelled rows an example
    of label 0 and of label 1 stands for; `share` is the share of toxic rows.
    """

    def __init__(self, numbers: dict[str, int], examples: list[tuple], rates: tuple[float, float], share: float):
        self.numbers, self.share = numbers, share
        held = np.bincount([f for _, _, counts in examples for f in counts], minlength=len(numbers))
        self.rarity = np.log(1 + len(examples) / np.maximum(held, 1))
        vectors = [(id_, toxic, *self.vector(counts)) for id_, toxic, counts in examples if counts]
        # examples with the same main feature lie together, which keeps the bounds of other blocks low
        vectors.sort(key=lambda v: (int(v[2][v[3].argmax()]), v[1], v[0]))
        self.ids = np.array([v[0] for v in vectors], np.int64)
        self.toxic = np.array([v[1] for v in vectors], np.int64)
        self.stands_for = np.array(rates)[self.toxic]
        self.blocks = -(-len(vectors) // BLOCK)
        sizes = [v[2].size for v in vectors]
        feature = np.concatenate([np.zeros(0, np.int64), *(v[2] for v in vectors)])
        weight = np.concatenate([np.zeros(0), *(v[3] for v in vectors)])
        example = np.repeat(np.arange(len(vectors)), sizes)
        order = np.lexsort((example, feature))
        self.postings, self.weights = example[order], weight[order]
        cells = feature * self.blocks + example // BLOCK
        self.starts = np.searchsorted(cells[order], np.arange(len(numbers) * self.blocks + 1))
        self.highest = np.zeros(len(numbers) * self.blocks)
        np.maximum.at(self.highest, cells, weight)
        self.highest = self.highest.reshape(len(numbers), self.blocks)

    def vector(self, counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        """The features of a text and their TF-IDF weights, of length one together."""
        features = np.array(sorted(counts), np.int64)
        weights = (1 + np.log([counts[f] for f in features.tolist()])) * self.rarity[features]
        return features, weights / np.sqrt(weights @ weights)

    def nearest(self, counts: Counter, neighbours: int) -> tuple[np.ndarray, np.ndarray]:
        """The most similar examples and their similarities, highest first; examples without a common feature never count."""
        if not counts or not self.blocks:
            return np.zeros(0, np.int64), np.zeros(0)
        features, weights = self.vector(counts)
        bounds = weights @ self.highest[features]
        order = np.argsort(-bounds, kind="stable")
        examples, similarities = np.zeros(0, np.int64), np.zeros(0)
        opened, width = 0, FIRST_BLOCKS
        while opened < order.size and bounds[order[opened]] > 0:
            if examples.size == neighbours and bounds[order[opened]] < similarities[-1] - ROUNDING:
                break
            blocks = order[opened : opened + width]
            cells = features[:, None] * self.blocks + blocks
            starts = self.starts[cells].ravel()
            sizes = self.starts[cells + 1].ravel() - starts
            ends = np.cumsum(sizes)
            at = np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)
            products = self.weights[at] * np.repeat(np.repeat(weights, blocks.size), sizes)
            found, owner = np.unique(self.postings[at], return_inverse=True)
            examples = np.concatenate([examples, found])
            similarities = np.concatenate([similarities, np.bincount(owner, products, found.size)])
            best = np.lexsort((examples, -similarities))[:neighbours]
            examples, similarities = examples[best], similarities[best]
            opened, width = opened + width, width * 2
        return examples, similarities

    def judge(self, counts: Counter, neighbours: int) -> tuple[float, np.ndarray]:
        """The score of a text, and the examples it rests on.

        The nearest examples vote with the cube of their similarity, each for as many labelled
        rows as it stands for; one more vote goes to the share of toxic rows overall.
        """
        examples, similarities = self.nearest(counts, neighbours)
        votes = np.minimum(similarities, 1) ** 3 * self.stands_for[examples]
        score = (votes @ self.toxic[examples] + self.share) / (votes.sum() + 1)
        return float(score), self.ids[examples]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    per_label: int = 2000,
    min_documents: int = 3,
    min_association: float = 25.0,
) -> ExampleIndex:
    """Index the whole texts of about `per_label` labelled documents of each label (all of a rarer one).

    A feature is telling if at least `min_documents` examples hold it and the likelihood ratio
    of its link with the label is at least `min_association`. Labels are 0 or 1; rows with a
    null id or label are left out, and an id with both labels counts as toxic. The id, an
    integer, draws the sample and names the evidence. Without labels all texts get score 0.
    """
    known = (
        labels.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("int").alias("toxic"))
        .where(F.col("id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    rows = dict(known.groupBy("toxic").count().collect())
    shares = [min(1.0, per_label / max(1, rows.get(y, 0))) for y in (0, 1)]
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(1 << 30)
    chosen = known.where(draw < F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0]))
    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    examples = cut_lineage(texts.join(F.broadcast(chosen), "id"))  # about 2 * per_label ids
    toxic, clean = (examples.where(F.col("toxic") == y).count() for y in (1, 0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = ([], [])
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held[label].append({f for word in set(find_words(text.lower())) for f in word_features(word)})
            counts = [Counter(f for features in part for f in features) for part in held]
            names = sorted(counts[0].keys() | counts[1].keys())
            columns = [pa.array(names, pa.string()), *(pa.array([c[f] for f in names], pa.int64()) for c in counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["feature", "clean", "toxic"])

    counted = (
        examples.select("text", "toxic")
        .mapInArrow(count, "feature string, clean bigint, toxic bigint")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("clean") + F.col("toxic") >= min_documents)
        .where(association(F.col("toxic"), F.col("clean"), toxic, clean) >= min_association)
    )
    numbers = {feature: i for i, feature in enumerate(sorted(r.feature for r in counted.select("feature").collect()))}

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(numbers)
        for batch in batches:
            counts = [list(features.of(text).items()) for text in batch.column(2).to_pylist()]
            kind = pa.map_(pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, kind)], names=["id", "toxic", "counts"])

    found = examples.select("id", "toxic", "text").mapInArrow(vectors, "id bigint, toxic int, counts map<int, int>")
    total = max(1, sum(rows.values()))
    return ExampleIndex(numbers, [tuple(r) for r in found.collect()], (1 / shares[0], 1 / shares[1]), rows.get(1, 0) / total)


def association(toxic: Column, clean: Column, all_toxic: int, all_clean: int) -> Column:
    """The likelihood ratio of a feature held by so many toxic and clean examples being independent of the label."""
    share = (toxic + clean) / F.lit(max(1, all_toxic + all_clean))

    def term(seen: Column, expected: Column) -> Column:
        return F.when((seen > 0) & (expected > 0), 2 * seen * F.log(seen / expected)).otherwise(0.0)

    return sum(
        (
            term(held, share * size) + term(F.lit(size) - held, (1 - share) * size)
            for held, size in ((toxic, all_toxic), (clean, all_clean))
        ),
        F.lit(0.0),
    )


def toxicity_column(text: Column, index: ExampleIndex, neighbours: int = 20) -> Column:
    """struct(score, evidence) for the whole text: how likely it is toxic, and the ids of the examples that say so.

    Null and empty texts, and texts without a telling feature, have no evidence and get the
    share of toxic rows as their score.
    """

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features = Features(index.numbers)
        for batch in batches:
            found = [index.judge(features.of(t.as_py() or ""), neighbours) for t in batch]
            scores = pa.array([score for score, _ in found], pa.float64())
            yield pa.StructArray.from_arrays(
                [scores, pa.array([ids for _, ids in found], pa.list_(pa.int64()))], names=["score", "evidence"]
            )

    # a filter on a deterministic function would make Spark call it twice for every text
    return F.arrow_udf(judge, "struct<score: double, evidence: array<bigint>>").asNondeterministic()(text)
