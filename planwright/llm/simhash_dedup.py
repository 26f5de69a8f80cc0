"""Near-duplicate documents by SimHash, with pivot distance tables to discard pairs early.

Every text becomes a 64-bit fingerprint. Fingerprints that share enough whole bit blocks
meet in one group; inside a group a table of distances to fixed reference fingerprints
discards most pairs (two fingerprints within the radius differ by no more than the radius
in their distance to any reference), and the survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planwright.llm.components import connected_components
from planwright.session import cut_lineage

HASH_SEED = 42
REFERENCES = 16  # reference fingerprints in the distance table
GROUP_ROWS = 4096  # larger groups are compared part by part, in different tasks
SMALL_GROUP = 8  # up to here all pairs of a group are compared at once


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of one UTF-8 text; 0 when it has no word.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A bit is
    set when more than half of the shingle hashes (repeats included) have it set. A text
    shorter than a shingle is hashed as a whole.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    width = min(shingle_words, len(words))
    spans = zip((ends - sizes)[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[i:j], HASH_SEED) for i, j in spans), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, hashes.size, 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > hashes.size, bitorder="little").view(np.int64)[0])


def simhash_column(text: Column, shingle_words: int = 4) -> Column:
    """The fingerprint of a text column as a signed 64-bit number; null counts as empty."""

    def fingerprints(texts: pa.Array) -> pa.Array:
        values = (simhash(t.as_py() or b"", shingle_words) for t in texts.cast(pa.binary()))
        return pa.array(values, pa.int64())

    return F.arrow_udf(fingerprints, "bigint")(text)


def block_keys(fingerprint: Column, radius: int, blocks: int) -> Column:
    """The group keys of a fingerprint: every choice of `blocks - radius` whole blocks.

    `radius` differing bits touch at most `radius` blocks, so two fingerprints within
    the radius agree in at least one choice. More blocks give more, but smaller, groups.
    """
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), blocks - radius)):
        key, width = F.lit(0).cast("bigint"), 0
        for b in chosen:
            bits = F.shiftrightunsigned(fingerprint, edges[b]).bitwiseAND(F.lit((1 << (edges[b + 1] - edges[b])) - 1))
            key, width = key.bitwiseOR(F.shiftleft(bits, width)), width + edges[b + 1] - edges[b]
        keys.append(key.bitwiseOR(F.lit(number << width).cast("bigint")))
    return F.array(*keys)


def near_links(fingerprints: DataFrame, radius: int = 4, blocks: int = 6) -> DataFrame:
    """Links (a, b) that connect all fingerprints within `radius` bits of each other.

    `fingerprints` has one column `fingerprint` of distinct 64-bit values. Every returned
    link is a pair within the radius, and two fingerprints within the radius are always
    connected by returned links, directly or through others; the pairs inside a dense
    group are not all listed. A group of more than GROUP_ROWS values is cut into parts
    that meet pair by pair in separate tasks.
    """
    keyed = fingerprints.select("fingerprint", F.explode(block_keys(F.col("fingerprint"), radius, blocks)).alias("key"))
    large = (
        keyed.groupBy("key")
        .count()
        .where(F.col("count") > GROUP_ROWS)
        .select("key", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != part)
    meets = F.when(F.col("parts").isNull(), F.array(F.lit(-1))).otherwise(others)
    groups = (
        keyed.join(large, "key", "left")
        .select("key", "fingerprint", part.alias("own"), F.explode(meets).alias("other"))
        .groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )
    references = reference_fingerprints(REFERENCES)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            offsets = members.offsets.to_numpy()
            values = members.values.to_numpy(zero_copy_only=False).view(np.uint64)
            found = link_groups(values, offsets, references, radius)
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], names=["a", "b"])

    return groups.select("members").mapInArrow(link, "a bigint, b bigint").distinct()


def reference_fingerprints(count: int) -> np.ndarray:
    """Fixed pseudo-random reference fingerprints."""
    return np.array([xxhash.xxh64_intdigest(str(i), HASH_SEED) for i in range(count)], np.uint64)


def link_groups(values: np.ndarray, offsets: np.ndarray, references: np.ndarray, radius: int) -> tuple:
    """Connect the values within `radius` bits inside each group `values[offsets[i]:offsets[i + 1]]`."""
    table = np.bitwise_count(values[:, None] ^ references).astype(np.int8)
    sizes = np.diff(offsets)
    group = np.repeat(np.arange(sizes.size), sizes)
    values, table = values[offsets[0] : offsets[-1]], table[offsets[0] : offsets[-1]]
    left, right = [], []
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    for lag in range(1, SMALL_GROUP):
        i = np.flatnonzero(small[lag:] & (group[lag:] == group[:-lag]))
        i = i[(np.abs(table[i] - table[i + lag]) <= radius).all(axis=1)]
        i = i[np.bitwise_count(values[i] ^ values[i + lag]) <= radius]
        left.append(values[i])
        right.append(values[i + lag])
    starts = offsets[:-1] - offsets[0]
    for g in np.flatnonzero(sizes > SMALL_GROUP):
        own = slice(starts[g], starts[g] + sizes[g])
        for a, b in _spanning_links(values[own], table[own], radius):
            left.append(a)
            right.append(b)
    return (np.concatenate(left), np.concatenate(right)) if left else (values[:0], values[:0])


def _spanning_links(values: np.ndarray, table: np.ndarray, radius: int) -> Iterator[tuple]:
    """Walk a group outwards from one member after another; each member is linked once, when first met."""
    rest = np.arange(1, values.size)
    queue = [0]
    while rest.size:
        if not queue:
            queue, rest = [int(rest[0])], rest[1:]
            continue
        seed = queue.pop()
        near = (np.abs(table[rest] - table[seed]) <= radius).all(axis=1)
        near[near] = np.bitwise_count(values[rest[near]] ^ values[seed]) <= radius
        if near.any():
            met = rest[near]
            yield np.full(met.size, values[seed]), values[met]
            queue += met.tolist()
            rest = rest[~near]


def simhash_components(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are linked by chains of at most `radius` differing bits.

    Returns (<id_col>, fingerprint, component_id) with one row per input row; component_id
    is the smallest id of the group, null only if every id in it is null. Null, empty and
    blank texts have fingerprint 0, which is linked like any other. Equal texts have equal
    fingerprints and are grouped before any pair is looked for, so a text that fills a
    third of the table costs as much as a single one. Other columns are ignored.
    """
    prints = cut_lineage(
        documents.select(F.col(id_col).alias("id"), simhash_column(F.col(text_col), shingle_words).alias("fingerprint"))
    )
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    components = connected_components(near_links(distinct.select("fingerprint"), radius))
    labelled = distinct.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_per_component(documents: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest doc_id stays.

    All columns are kept. Rows that repeat a doc_id count as one document.
    """
    components = simhash_components(documents, "doc_id", "text", shingle_words, radius)
    copies = components.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("copy_id"))
    return documents.join(copies, documents["doc_id"].eqNullSafe(copies["copy_id"]), "left_anti")
