"""Text operators against brute-force versions, round trips and held-out data. All rows are made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import identify_language
from planwright.llm.byte_pair_encoding import decode_column, encode_column, load_model
from planwright.llm.decontamination import drop_contaminated, find_benchmark_passages
from planwright.llm.fingerprints import fingerprint_column, likeness
from planwright.llm.html_extraction import leaf_blocks, main_text_column, train_field
from planwright.llm.labelled_pages import labelled_pages
from planwright.llm.language_id import fit_language_model, language_column
from planwright.llm.license_scan import NOTICES, PHRASES, find_notices

ODD_TEXTS = [None, "", " ", "\n\t", "a", "a b", "Zwölf Bücher, 漢字 und 😀!", "x " * 30_000, "same text here", "same text here"]


def table(spark, texts, **columns):
    """Documents with the given texts; other columns clash with names used inside the operators."""
    rows = [(i, t, "words", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, words string, notice int")


def prose(rng, count, alphabet="abcdefghij"):
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count))


def test_encoding_equals_the_tokenizer_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(5)
    signs = " \n\t\r\x0b\x1c\x85\xa0　aabbthe'sREé½٣漢😀́ßı_-#\x00|<>"
    texts = ODD_TEXTS + ["a<|endoftext|>b  c <|endoftext|>"] + ["".join(rng.choices(signs, k=40)) for _ in range(500)]
    model = load_model()
    ids = table(spark, texts).select("doc_id", "text", encode_column(F.col("text"), model).alias("ids"))
    for row in ids.select("*", decode_column(F.col("ids"), model).alias("back")).collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")


def test_notices_are_found_wherever_their_words_stand_together(spark):
    texts = ODD_TEXTS + [
        "ALL rights reserved, all-rights... reserved; all rights are reserved",
        "GNU General Public License. CC BY",
        "Licensed under the Apache License, Version 2.0.",
        "licensed strictly under the apache license version 2 0",
        "general public",
    ]
    found = {}
    for row in find_notices(table(spark, texts), PHRASES + NOTICES).collect():
        found.setdefault(row.doc_id, []).append((row.label, row.start_word))
    first = len(ODD_TEXTS)
    assert {k: sorted(v) for k, v in found.items()} == {
        first: [("reserved", 0), ("reserved", 3)],
        first + 1: [("cc-by", 4), ("gpl", 1)],
        first + 2: [("apache-2.0", 0)],
        first + 3: [("apache-2.0", 2)],
    }
    assert find_notices(table(spark, []), PHRASES).count() == 0


def test_published_notices_are_told_from_their_siblings(spark):
    gnu = "under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License"
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    creative = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    texts = {
        gnu.format("General", "3"): {"gpl", "gpl-3.0"},
        gnu.format("General", "2"): {"gpl", "gpl-2.0"},
        gnu.format("Lesser General", "3"): {"gpl", "lgpl-3.0"},
        gnu.format("Lesser General", "2.1"): {"gpl", "lgpl-2.1"},
        gnu.format("Affero General", "3"): {"gpl", "agpl-3.0"},
        f"{isc}, provided that the above copyright notice and this permission notice appear in all copies.": {"isc"},
        f"{isc}.": set(),
        creative.format(""): {"cc-by"},
        creative.format("-NonCommercial"): {"cc-by-nc"},
        creative.format("-NoDerivatives"): set(),
        "Licensed under the MIT License.": {"mit"},
        "Licensed under the ISC License.": set(),
        "Licensed under the GNU General Public License, version 2": {"gpl", "gpl-2.0"},
        "Licensed under the GNU General Public License, version 3": {"gpl", "gpl-3.0"},
        "Licensed under the GNU Lesser General Public License, version 3": {"gpl"},
        "Licensed under the Apache License, Version 2.0 (the \"License\")": {"apache-2.0"},
        "Licensed under the Apache License, Version 1.1": set(),
    }
    found = {i: set() for i in range(len(texts))}
    for row in find_notices(table(spark, list(texts)), PHRASES + NOTICES).collect():
        found[row.doc_id].add(row.label)
    assert [*found.values()] == [*texts.values()]


def test_full_licence_texts_are_named_by_their_openings_and_clauses(spark):
    gnu = "GNU {} PUBLIC LICENSE\n   Version {}\n\nCopyright (C) Free Software Foundation, Inc. Everyone is permitted to copy"
    mit = """MIT License

        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction"""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: 1. Redistributions of source code must retain the above copyright notice"""
    third = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission."""
    texts = {
        gnu.format("GENERAL", "2, June 1991"): {"gpl", "gpl-2.0"},
        gnu.format("GENERAL", "3, 29 June 2007"): {"gpl", "gpl-3.0"},
        gnu.format("LESSER GENERAL", "2.1, February 1999"): {"gpl", "lgpl-2.1"},
        gnu.format("LESSER GENERAL", "3, 29 June 2007"): {"gpl", "lgpl-3.0"},
        gnu.format("AFFERO GENERAL", "3, 19 November 2007"): {"gpl", "agpl-3.0"},
        "Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/": {"apache-2.0"},
        "Mozilla Public License Version 2.0\n====\n1. Definitions": {"mpl-2.0"},
        "Mozilla Public License Version 1.1": set(),
        mit: {"mit"},
        bsd: {"bsd"},
        f"{bsd} {third}": {"bsd", "bsd-3-clause"},
    }
    found = {i: set() for i in range(len(texts))}
    for row in find_notices(table(spark, list(texts)), PHRASES + NOTICES).collect():
        found[row.doc_id].add(row.label)
    assert [*found.values()] == [*texts.values()]


def test_likeness_estimates_the_share_of_common_shingles(spark):
    rng = random.Random(3)
    texts = [prose(rng, n) for n in (6, 20, 60, 300, 2000) for _ in range(6)]
    pairs = [(a, a[: int(len(a) * rng.random())] + b[:400]) for a in texts for b in texts[:4]]
    rows = spark.createDataFrame(pairs + [(None, ""), ("A  b", "a b")], "a string, b string")
    got = rows.select("a", "b", likeness(fingerprint_column(F.col("a")), fingerprint_column(F.col("b"))).alias("x")).collect()

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    errors = [r.x - len(shingles(r.a) & shingles(r.b)) / len(shingles(r.a) | shingles(r.b)) for r in got]
    assert np.std(errors) < 0.06 and abs(np.mean(errors)) < 0.03
    assert [r.x for r in got[-2:]] == [1.0, 1.0]


def test_benchmark_passages_are_found_and_other_documents_kept(spark):
    rng = random.Random(8)
    items = [(i, prose(rng, rng.randint(12, 60))) for i in range(40)] + [(90, None), (91, ""), (92, "too short")]
    clean = [prose(rng, 400) for _ in range(60)]
    texts, wanted = list(ODD_TEXTS) + clean, set()
    for i, text in items[:40]:
        wanted.add((len(texts), i))
        texts.append(f"{prose(rng, rng.randint(0, 90))} {text.upper()}. {prose(rng, 50)}")
    documents = table(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = find_benchmark_passages(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == wanted and len(found) == len(wanted)
    assert min(r.similarity for r in found) >= 0.8
    documents = documents.withColumn("leaking_id", F.lit(0))
    kept = drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns and kept.count() == len(ODD_TEXTS) + len(clean)
    assert find_benchmark_passages(documents, benchmark.limit(0)).count() == 0


def test_items_shorter_than_a_shingle_must_occur_as_they_are(spark):
    texts = ["Two words", "two, words two words!", "words two", "two", None, "", "x two\nwords y", "all of these four words", "these four"]
    items = [(1, "two words"), (2, "Of these FOUR words"), (3, "--"), (4, "two words"), (5, "all of these four words")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = find_benchmark_passages(table(spark, texts).coalesce(1), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {
        (0, 1, 0), (0, 4, 0), (1, 1, 0), (1, 4, 0), (6, 1, 1), (6, 4, 1), (7, 2, 1), (7, 5, 0)
    }
    assert {r.similarity for r in found} == {1.0}


def test_every_passage_as_similar_as_the_threshold_is_found(spark):
    rng = random.Random(12)

    def shingles(words):
        return Counter(zip(*(words[i:] for i in range(5))))

    def similarity(a, b):
        return (a & b).total() / (a | b).total()

    items, texts, wanted = [], [], {}
    for i in range(150):
        item = prose(rng, rng.randint(16, 59)).split()
        copy, least = list(item), item
        while similarity(shingles(item), shingles(copy)) >= 0.8:  # the last copy still similar enough is put in
            least = list(copy)
            at = rng.choice([0, len(copy) - 1]) if i % 3 else rng.randrange(len(copy))
            copy[at : at + 1] = [[], [], ["added", copy[at]], ["replaced"]][rng.randrange(4)]
        before = prose(rng, rng.randint(0, 90)).split()
        items.append((i, " ".join(item)))
        texts.append(" ".join([*before, *least, *prose(rng, 50).split()]))
        words = texts[-1].split()
        runs = (shingles(words[a:b]) for a in range(len(words)) for b in range(a + 12, min(len(words), a + 75) + 1))
        wanted[i] = max(similarity(shingles(item), run) for run in runs) if i < 10 else None
    found = find_benchmark_passages(table(spark, texts), spark.createDataFrame(items, "item_id bigint, text string"))
    got = {r.item_id: r for r in found.collect()}
    assert {(r.doc_id, r.item_id) for r in got.values()} == {(i, i) for i in range(150)}
    assert [got[i].similarity for i in range(10)] == [wanted[i] for i in range(10)]


def test_items_listed_one_after_another_with_the_same_opening_and_closing_are_found(spark):
    rng = random.Random(11)
    opening, closing = prose(rng, 8), prose(rng, 6)
    items = [(i, f"{opening} {prose(rng, 26)} {closing}") for i in range(30)]
    documents = table(spark, [" ".join(text for _, text in items)])
    found = find_benchmark_passages(documents, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r.item_id, r.similarity, r.first_word) for r in found} == {(i, 1.0, 40 * i) for i, _ in items}


def test_languages_are_told_apart_on_unseen_documents(spark):
    rng = random.Random(2)
    alphabets = {"one": "abcdeilmn", "two": "bcdfoprst", "three": "aghkouvwz"}
    rows = [(i, prose(rng, 30, alphabets[lang]), lang) for i, lang in enumerate(list(alphabets) * 60)]
    rows += [(900, None, "one"), (901, "abc", None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = fit_language_model(documents.where("doc_id % 2 = 0"))
    found = documents.select("*", language_column(F.col("text"), model).alias("found")).where("doc_id % 2 = 1 AND lang IS NOT NULL")
    right = [r.found.lang == r.lang for r in found.collect()]
    assert np.mean(right) > 0.97
    odd = table(spark, [None, "", "12 ½ ..."]).select(language_column(F.col("text"), model).alias("found")).collect()
    assert {tuple(r.found) for r in odd} == {("und", 0.0)}
    nothing = fit_language_model(documents.limit(0))
    assert documents.limit(1).select(language_column(F.col("text"), nothing)["lang"]).first()[0] == "und"


def test_documents_stay_when_no_language_could_be_learnt(spark):
    texts = [None, "", "12 ½ ...", "a clean text", "漢字"]
    documents = table(spark, texts).withColumn("lang", F.lit(None).cast("string"))
    kept = identify_language(spark, documents, "").collect()
    assert {(r.text, r.lang) for r in kept} == {("a clean text", None), ("漢字", None)}


def test_main_text_of_unseen_pages(spark):
    field = train_field()
    right = [
        keep == bool(labels[re.search(r"w\d+a*", text)[0]])
        for html, labels in labelled_pages(100, seed=99)
        for (text, _), keep in zip(leaf_blocks(html), field.decode([f for _, f in leaf_blocks(html)]))
    ]
    assert np.mean(right) > 0.98
    pages = [
        "<nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three.<p>Four.</article><footer>&copy; Me</footer>",
        None,
        "",
        "<script>var a = '<p>no</p>'</script><!-- <p>no</p>",
    ]
    assert [r[0] for r in table(spark, pages).select(main_text_column(F.col("text"))).collect()] == [
        "A & B\n\nOne two three.\n\nFour.",
        "",
        "",
        "",
    ]


@pytest.mark.parametrize("opened", ["<div>", "<a href='x", "<!--", "<script>"])
def test_unclosed_markup_takes_linear_time(opened):
    assert isinstance(leaf_blocks(opened * 20_000), list)
