"""Words of a corpus grouped with the spelling they most likely stand for, one edit away.

Two words one edit apart agree in all but one of a few segments, so words meet by what is
left when a segment is taken out. What was taken out is then compared by one walk over the
sorted list: words that share a beginning share the rows of the edit matrix up to there,
and a whole range is skipped as soon as its shared beginning is more than one edit away.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planwright.session import cut_lineage

SEGMENTS = 3
GROUP_ROWS = 4096  # the words of a larger group are searched part by part, in different tasks
WORDS_AT_ONCE = 1 << 20  # words counted before a task passes its counts on

#: ASCII letters and U+00C0 to U+00FF.
LETTERS = r"[A-Za-zÀ-ÿ]+"
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def count_words(texts: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) of the words in the one text column of `texts`: runs of LETTERS with only A-Z in lower case.

    Words of fewer than `min_length` letters or `min_count` occurrences are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = re.compile(LETTERS).findall, Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(find((text.as_py() or "").translate(ASCII_LOWER)))
                if len(counts) >= WORDS_AT_ONCE:
                    yield from pack(counts)
                    counts = Counter()
        yield from pack(counts)

    def pack(counts: Counter) -> list[pa.RecordBatch]:
        found = {word: n for word, n in counts.items() if len(word) >= min_length}
        table = pa.table([pa.array([*found], pa.string()), pa.array([*found.values()], pa.int64())], names=["word", "n"])
        return table.to_batches(max_chunksize=1 << 16)

    counted = texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= min_count)


def spelling_variants(
    documents: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3, times: int = 2
) -> DataFrame:
    """Every frequent enough word of the texts with the word it is probably a variant of.

    Returns (word, form, root, n, n_near, form_n). Words are near if one inserted, deleted or
    replaced letter turns one into the other; `n_near` counts a word's near words. `form` is
    the most frequent of them (of equals the first in code-point order) if it occurs at
    least `times` as often as the word, else null. `root` is the word reached by following
    forms to the end, the word itself if it has none. Null and empty texts have no words.
    """
    words = cut_lineage(count_words(documents.select(text_col), min_length, min_count))
    near = (
        near_words(words)
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
        .select(F.col("word").alias("near_word"), "n_near", (-F.col("best.minus_n")).alias("near_n"), "best.near")
    )
    accepted = F.col("near_n") >= times * F.col("n")
    joined = words.join(near, F.col("word") == F.col("near_word"), "left").select(
        "word",
        F.when(accepted, F.col("near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(accepted, F.col("near_n")).alias("form_n"),
    )
    formed = cut_lineage(joined)
    roots = follow(formed.where(F.col("form").isNotNull()).select("word", "form")).select(F.col("word").alias("variant"), "root")
    return formed.join(roots, F.col("word") == F.col("variant"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def follow(links: DataFrame) -> DataFrame:
    """(word, root) for every (word, form) link: the end of its chain, which must not loop.

    Every round doubles the distance covered, so a chain of a thousand links takes ten.
    """
    reached = links.select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(
            reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        )
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def near_words(words: DataFrame) -> DataFrame:
    """For the distinct words of (word, n): (word, n_near, near_n, near), in several rows a word that add up.

    Each row counts some of the word's near words, no near word twice, and names the most
    frequent of those counted. Words without near words have no row.
    """
    length = F.length("word")
    places = F.array(
        *(
            _taken_out(shorter, number)
            for shorter in (length, length - 1)  # of a pair, the shorter word's length sets the segments
            for number in range(SEGMENTS)
        )
    )
    keyed = words.select("word", "n", F.explode(places).alias("at")).select("word", "n", "at.*").where("shorter > 0")
    large = (
        keyed.groupBy("shorter", "segment", "kept")
        .count()
        .where(F.col("count") > GROUP_ROWS)
        .select("shorter", "segment", "kept", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    spread = keyed.join(large, ["shorter", "segment", "kept"], "left").select(
        *keyed.columns,
        F.pmod(F.xxhash64("word"), parts).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"),
    )
    group = ["shorter", "segment", "kept", "part"]
    sorted_words = spread.repartition(*group).sortWithinPartitions(*group, "piece")
    columns = ["word", "n", "piece", F.hash(*group).alias("group"), "shorter", "segment", "kept", (F.col("own") == F.col("part")).alias("listed")]
    return sorted_words.select(*columns).mapInArrow(_search_groups, "word string, n_near bigint, near_n bigint, near string")


def _taken_out(shorter: Column, number: int) -> Column:
    """A word without segment `number`, and that segment, when segments are those of a word of length `shorter`."""
    start = F.floor(shorter * number / SEGMENTS).cast("int")
    after = shorter - F.floor(shorter * (number + 1) / SEGMENTS).cast("int")
    end = F.length("word") - after
    return F.struct(
        shorter.alias("shorter"),
        F.lit(number).alias("segment"),
        F.concat(F.substring("word", F.lit(1), start), F.lit(" "), F.substring("word", end + 1, after)).alias("kept"),
        F.substring("word", start + 1, end - start).alias("piece"),
    )


def _search_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search whole groups of sorted rows; a group that a batch cuts off waits for the next batch."""
    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if waiting is None else pa.concat_tables([waiting, table]).combine_chunks()
        new = _group_starts(table)
        last = int(np.flatnonzero(new)[-1]) if table.num_rows else 0
        waiting = table.slice(last)
        if last:
            yield from _near_in_groups(table.slice(0, last), new[:last]).to_batches()
    if waiting is not None and waiting.num_rows:
        yield from _near_in_groups(waiting, _group_starts(waiting)).to_batches()


def _group_starts(table: pa.Table) -> np.ndarray:
    """Whether each row begins another group than the row before it."""
    new = np.ones(table.num_rows, bool)
    new[1:] = False
    for name in ("group", "shorter", "segment", "kept"):
        column = table.column(name)
        new[1:] |= pc.not_equal(column.slice(1), column.slice(0, max(0, table.num_rows - 1))).to_numpy()
    return new


def _near_in_groups(table: pa.Table, new_group: np.ndarray) -> pa.Table:
    """Count each word's near words within its group and find the most frequent one.

    `ranges` are ranges of the sorted list whose pieces share their first `depth` letters.
    Each searched word goes through the ranges still within one edit, with three cells of
    the edit matrix: its first depth - 1, depth and depth + 1 letters against the shared ones.
    """
    pieces, words = table.column("piece"), table.column("word")
    sizes = pc.utf8_length(pieces).to_numpy().astype(np.int64)
    longer = pc.utf8_length(words).to_numpy() > table.column("shorter").to_numpy()
    final = table.column("segment").to_numpy() == SEGMENTS - 1
    starts = np.cumsum(sizes + 2) - sizes  # two zeros before, between and after the pieces match no letter
    codes = np.frombuffer("\0\0".join(["", *pieces.to_pylist(), "\0\0"]).encode("utf-32-le"), np.uint32)

    group = np.cumsum(new_group) - 1
    rows = np.flatnonzero(table.column("listed").to_numpy())
    ranges = group[rows]
    # searched words, the ranges they are in, their cells, and whether all letters but the last are equal
    word, at = np.arange(table.num_rows), group
    left, middle, right = np.full(word.size, 2), np.zeros(word.size, np.int64), np.where(sizes > 0, 1, 2)
    equal = np.zeros(word.size, bool)
    pairs = []
    for depth in range(int(sizes.max()) + 1):
        ended = sizes[rows] == depth
        last = np.full(group[-1] + 1 if depth == 0 else count, -1)
        last[ranges[ended]] = rows[ended]  # at most one piece of a range ends here, pieces being distinct
        other, ahead = last[at], sizes[word] - depth
        cell = np.choose(np.clip(ahead + 1, 0, 2), [left, middle, right])
        near = (other >= 0) & (np.abs(ahead) <= 1) & (cell == 1) & ~(longer[word] & longer[other])
        # where one piece only continues the other, the next segment finds the pair too
        near &= final[word] | ~np.where(ahead > 0, middle == 0, (ahead < 0) & equal)
        pairs.append((word[near], other[near]))

        rows, ranges = rows[~ended], ranges[~ended]
        if not rows.size:
            break
        letter = codes[starts[rows] + depth]
        new = np.ones(rows.size, bool)
        new[1:] = (ranges[1:] != ranges[:-1]) | (letter[1:] != letter[:-1])
        firsts = np.searchsorted(ranges[new], np.arange(last.size + 1))
        letter, ranges = letter[new], np.cumsum(new) - 1
        count = letter.size

        fan = np.diff(firsts)[at]
        kept = np.repeat(np.arange(word.size), fan)
        at = np.arange(kept.size) + np.repeat(firsts[at] - np.cumsum(fan) + fan, fan)
        word, left, middle, right = word[kept], left[kept], middle[kept], right[kept]
        equal, here, size = middle == 0, starts[word] + depth, sizes[word]
        left = np.minimum(left + (codes[here - 1] != letter[at]), middle + 1)
        middle = np.minimum(np.minimum(middle + (codes[here] != letter[at]), right + 1), left + 1)
        right = np.minimum(right + (codes[np.minimum(here + 1, codes.size - 1)] != letter[at]), middle + 1)
        left[size < depth], middle[size < depth + 1], right[size < depth + 2] = 2, 2, 2
        near = np.minimum(np.minimum(left, middle), right) < 2
        word, at, equal, left, middle, right = (x[near] for x in (word, at, equal, left, middle, right))

    word, other = (np.concatenate(x) for x in zip(*pairs))
    n = table.column("n").to_numpy()
    alphabetical = np.empty(table.num_rows, np.int64)
    alphabetical[pc.sort_indices(words).to_numpy()] = np.arange(table.num_rows)
    order = np.lexsort((alphabetical[other], -n[other], word))
    word, best, near_words_of = np.unique(word[order], return_index=True, return_counts=True)
    best = other[order][best]
    columns = [words.take(pa.array(word)), pa.array(near_words_of), pa.array(n[best]), words.take(pa.array(best))]
    return pa.table(columns, names=["word", "n_near", "near_n", "near"]).combine_chunks()
