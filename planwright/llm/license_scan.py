"""Find licence notices in documents by diagonal voting.

Every pair of neighbouring words of a text is joined by its hash to the places of the same
pair in the notices. A pair votes for the diagonal "text position minus notice position",
that is for the place where the notice would start. Votes on one diagonal, or on
neighbouring ones where words were added or left out, make a span, which is kept when
it covers enough of the notice.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases that mark a licence by themselves: label, words.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]
# Standard notices of common licences, and the titles that open their full texts: label, words. Pairs joined by "_" tell a notice from
# others that share most of its words, so a span must hold all of them.
NOTICES = [
    (
        "agpl-3.0",
        "under the terms of the gnu_affero general public license "
        "as published by the free software foundation either version_3",
    ),
    ("agpl-3.0", "gnu_affero general public license version_3_19 november 2007"),
    ("apache-2.0", "licensed under the apache license version_2_0"),
    ("apache-2.0", "apache license version_2_0 january 2004"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    (
        "bsd-3-clause",
        "may be used to endorse or promote products derived from this software without specific prior written permission",
    ),
    ("cc-by", "creative commons attribution_4_0 international"),
    ("cc-by-nc", "creative commons attribution_noncommercial_4_0 international"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("gpl-2.0", "licensed under the gnu_general public license version_2"),
    ("gpl-2.0", "gnu_general public license version_2_june 1991"),
    (
        "gpl-2.0",
        "under the terms of the gnu_general public license as published by the free software foundation either version_2",
    ),
    ("gpl-3.0", "licensed under the gnu_general public license version_3"),
    ("gpl-3.0", "gnu_general public license version_3_29 june 2007"),
    (
        "gpl-3.0",
        "under the terms of the gnu_general public license as published by the free software foundation either version_3",
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software_for any purpose with or without fee "
        "is hereby granted_provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("lgpl-2.1", "gnu_lesser general public license version_2_1_february 1999"),
    (
        "lgpl-2.1",
        "under the terms of the gnu_lesser general public license "
        "as published by the free software foundation either version_2_1",
    ),
    ("lgpl-3.0", "gnu_lesser general public license version_3_29 june 2007"),
    (
        "lgpl-3.0",
        "under the terms of the gnu_lesser general public license "
        "as published by the free software foundation either version_3",
    ),
    ("mit", "licensed under the mit license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v_2_0"),
    ("mpl-2.0", "mozilla public license version_2_0"),
    ("public-domain", "this is free and unencumbered software released into the public domain"),
]
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORDS_PER_SHIFT = 8  # a notice may shift by one word for so many of its words


def words_column(text: Column) -> Column:
    """The words of a text: runs of digits, letters and all characters beyond ASCII, with A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def holds_joined_pairs(notices: list[tuple[str, str]], places: Column) -> Column:
    """Whether the places found of a notice include all its pairs joined by "_"."""
    holds = F.lit(True)
    for number, (_, text) in enumerate(notices):
        joined = [i for i, sign in enumerate(re.findall("[ _]", text)) if sign == "_"]
        if joined:
            missing = F.array_except(F.array(*map(F.lit, joined)), places)
            holds &= (F.col("notice") != number) | (F.size(missing) == 0)
    return holds


def notice_pairs(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """One row per word pair of each notice; a few hundred rows, so every task can hold them."""
    rows = []
    for number, (label, text) in enumerate(notices):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        if len(words) < 2:
            raise ValueError(f"a notice needs two words: {text!r}")
        rows += [
            F.struct(
                F.lit(number).alias("notice"),
                F.lit(label).alias("label"),
                F.lit(len(words) - 1).alias("pairs"),
                F.lit(i).alias("place"),
                F.lit(a).alias("first"),
                F.lit(b).alias("second"),
            )
            for i, (a, b) in enumerate(zip(words, words[1:]))
        ]
    table = spark.range(1).select(F.inline(F.array(*rows)))
    return table.withColumn("pair_hash", F.xxhash64("first", "second"))


def find_notices(
    documents: DataFrame,
    notices: list[tuple[str, str]],
    id_col: str = "doc_id",
    text_col: str = "text",
    min_coverage: float = 0.8,
) -> DataFrame:
    """The spans of whole texts that hold a notice, or most of it.

    Returns (<id_col>, text_hash, notice, label, start_word, end_word, coverage) per span, with
    words counted from 0, end_word exclusive, and coverage the share of the notice's word
    pairs found. Spans of different notices may overlap. Rows with the same id and text
    count once; rows that share an id but not the text are told apart by text_hash. Null
    and empty texts have no span.
    """
    texts = documents.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), words_column(F.col(text_col)).alias("words")
    )
    hashes = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1)))
    pairs = texts.select("id", "text_hash", "words", F.posexplode(hashes).alias("at", "pair_hash"))
    votes = (
        pairs.join(F.broadcast(notice_pairs(documents.sparkSession, notices)), "pair_hash")
        .where((F.get("words", F.col("at")) == F.col("first")) & (F.get("words", F.col("at") + 1) == F.col("second")))
        .groupBy("id", "text_hash", "notice", "label", "pairs", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.collect_set("place").alias("places"), F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    )
    same_notice = Window.partitionBy("id", "text_hash", "notice").orderBy("diagonal")
    shift = F.col("diagonal") - F.lag("diagonal").over(same_notice)
    apart = F.coalesce(shift > F.floor((F.col("pairs") + 1) / WORDS_PER_SHIFT), F.lit(True))
    places = F.array_distinct(F.flatten(F.collect_list("places")))
    return (
        votes.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(same_notice))
        .groupBy("id", "text_hash", "notice", "label", "pairs", "span")
        .agg(
            F.min("first_at").cast("bigint").alias("start_word"),
            (F.max("last_at") + 2).cast("bigint").alias("end_word"),
            places.alias("found"),
        )
        .withColumn("coverage", F.size("found") / F.col("pairs"))
        .where((F.col("coverage") >= min_coverage) & holds_joined_pairs(notices, F.col("found")))
        .select(F.col("id").alias(id_col), "text_hash", "notice", "label", "start_word", "end_word", "coverage")
    )
