"""Language identification by word frequencies, backing off to shorter and shorter character n-grams.

A word that the model knows counts with its log frequency in every language. An unseen
word is judged by its longest known character n-grams.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

find_words = re.compile(r"[^\W\d_]+").findall
LONGEST_GRAM = 5
CACHED_WORDS = 400_000  # unseen words remembered by a task before it starts afresh
EVIDENCE_WORDS = 20  # the score of a longer text is that of so many average words


class LanguageModel:
    """Log frequencies of words and n-grams: one row of `scores` per entry of `rows`, one column per language."""

    def __init__(self, languages: list[str], words: dict[str, np.ndarray], grams: dict[str, np.ndarray]):
        self.languages = languages
        self.words, word_scores = _log_frequencies(words, len(languages))
        self.grams, self.gram_scores = _log_frequencies(grams, len(languages))
        self.word_scores = word_scores


def _log_frequencies(counts: dict[str, np.ndarray], languages: int) -> tuple[dict[str, int], np.ndarray]:
    """Smoothed log frequency per language, relative to the mean over the languages."""
    if not counts:
        return {}, np.zeros((0, languages))
    table = np.array([*counts.values()], np.float64) + 0.5
    logs = np.log(table / table.sum(axis=0))
    return dict(zip(counts, range(len(counts)))), logs - logs.mean(axis=1, keepdims=True)


def labelled_sample(documents: DataFrame, id_col: str, label_col: str, per_label: int) -> DataFrame:
    """About `per_label` rows of each label (all rows of a smaller one), chosen by a hash of the id.

    Rows without a label are left out.
    """
    labelled = documents.where(F.col(label_col).isNotNull())
    shares = labelled.groupBy(F.col(label_col).alias("_label")).agg((F.lit(per_label) / F.count(F.lit(1))).alias("_share"))
    draw = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)) / F.lit(1 << 30)
    return labelled.join(F.broadcast(shares), F.col(label_col) == F.col("_label")).where(draw < F.col("_share"))


def fit_language_model(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    per_language: int = 2000,
    min_count: int = 3,
) -> LanguageModel:
    """Learn word and n-gram frequencies from the whole texts of a bounded sample of labelled rows.

    The sample holds about `per_language` documents of each language; words and n-grams
    seen less than `min_count` times in it are left out. The id only draws the sample.
    With no labelled rows the model has no language and predicts "und".
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[tuple[str, str], int] = {}
            for label, text in zip(*(c.to_pylist() for c in batch.columns)):
                for word in find_words((text or "").lower()):
                    counts[label, word] = counts.get((label, word), 0) + 1
            labels, words = zip(*counts) if counts else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(labels, pa.string()), pa.array(words, pa.string()), pa.array([*counts.values()], pa.int64())],
                names=["label", "token", "n"],
            )

    sample = labelled_sample(documents.select(id_col, text_col, label_col), id_col, label_col, per_language)
    words = (
        sample.select(F.col(label_col).alias("label"), F.col(text_col).alias("text"))
        .mapInArrow(count, "label string, token string, n bigint")
        .groupBy("label", "token")
        .agg(F.sum("n").alias("n"))
    )
    inner = [
        F.transform(
            F.sequence(F.lit(1), F.length("marked") - (size - 1)),
            lambda at, size=size: F.substring("marked", at, F.lit(size)),
        )
        for size in range(1, LONGEST_GRAM + 1)
    ]
    grams = (
        words.withColumn("marked", F.concat(F.lit(" "), "token", F.lit(" ")))
        .select(
            "label",
            "n",
            F.explode(
                F.concat(*(F.when(F.length("marked") >= i + 1, g).otherwise(F.array()) for i, g in enumerate(inner)))
            ).alias("token"),
        )
        .groupBy("label", "token")
        .agg(F.sum("n").alias("n"))
    )
    found = [_frequent(table, min_count) for table in (words, grams)]
    languages = sorted({label for table in found for row in table for label in row["counts"]})
    tables = [
        {row["token"]: np.array([row["counts"].get(x, 0) for x in languages]) for row in sorted(table)} for table in found
    ]
    return LanguageModel(languages, *tables)


def _frequent(counts: DataFrame, min_count: int) -> list:
    """The tokens with enough occurrences, each with a map of its counts; bounded by the sample."""
    return (
        counts.groupBy("token")
        .agg(F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("counts"), F.sum("n").alias("total"))
        .where(F.col("total") >= min_count)
        .select("token", "counts")
        .collect()
    )


class Judge(dict):
    """Scores texts; as a dict it gives the row of `scores` for every word, judging unseen words once."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.words)
        self.model = model
        self.scores = np.concatenate([model.word_scores, np.zeros((CACHED_WORDS, len(model.languages)))])

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        if row == self.scores.shape[0]:
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[row] = self._by_grams(word)
        return row

    def _by_grams(self, word: str) -> np.ndarray:
        """The mean score of the longest n-grams of the word that the model knows."""
        marked, known = f" {word} ", self.model.grams
        for size in range(LONGEST_GRAM, 0, -1):
            grams = (marked[i : i + size] for i in range(len(marked) - size + 1))
            rows = [known[gram] for gram in grams if gram in known and gram != " "]
            if rows:
                return self.model.gram_scores[rows].mean(axis=0)
        return np.zeros(len(self.model.languages))

    def predict(self, text: str | None) -> tuple[str, float]:
        words = find_words(text.lower()) if text else []
        if not self.model.languages or not any(c.isalpha() for w in words for c in w):
            return "und", 0.0
        rows = [*map(self.__getitem__, words)]
        mean = self.scores[rows].mean(axis=0)
        odds = np.exp((mean - mean.max()) * min(len(words), EVIDENCE_WORDS))
        best = int(mean.argmax())
        if len(self) >= len(self.model.words) + CACHED_WORDS:
            self.clear()
            self.update(self.model.words)
        return self.model.languages[best], float(odds[best] / odds.sum())


def language_column(text: Column, model: LanguageModel) -> Column:
    """struct(lang, score) for the whole text: a language of the model and its probability.

    Texts that are null or hold no letter give ("und", 0). Equal evidence for several
    languages gives the first by name.
    """

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        judge = Judge(model)
        for batch in batches:
            found = [judge.predict(t.as_py()) for t in batch]
            names, scores = zip(*found) if found else ((), ())
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"]
            )

    # a filter on a deterministic function would make Spark call it twice for every text
    return F.arrow_udf(predict, "struct<lang: string, score: double>").asNondeterministic()(text)
