"""Toxicity, spelling variants and ranked search, against brute-force versions. All rows are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from planwright.llm import spelling_variants as spelling
from planwright.llm.lexical_search import rank_documents
from planwright.llm.toxicity import ExampleIndex, fit_toxicity, toxicity_column

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def brute_search(documents, queries, top):
    find = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+").findall
    bags = [(i, Counter(find((text or "").translate(ASCII_LOWER)))) for i, text in documents]
    bags = [(i, bag, sum(bag.values())) for i, bag in bags if bag]
    count, total = len(bags), sum(n for _, _, n in bags)
    held = Counter(term for _, bag, _ in bags for term in bag)
    rows = []
    for query, terms in queries.items():
        scores = []
        for i, bag, n in bags:
            m = 50 + 50 * n * count // total
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m))
                for t in set(find((terms or "").translate(ASCII_LOWER))) & bag.keys()
            )
            if score:
                scores.append((-score, i is None, i or 0, i))
        rows += [(query, rank, i, -minus) for rank, (minus, _, _, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows, key=str)


def test_search_equals_brute_force(spark):
    rng = random.Random(3)
    words = ["Sea", "sea", "Été", "été", "7", "x_y", "of", "of", "of", "\x7f", "日本"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(12))) for _ in range(300)]
    texts += [None, "", "-- _", "sea of", "sea of", "sea " * 50_000]
    documents = [*enumerate(texts), (5, texts[5]), (None, "sea of")] + [(1000 + i, "SEA-of") for i in range(200)]
    queries = {1: "The sea of Été", 2: None, 3: "unheard", 4: "7 7 x", None: "日本"}
    frame = spark.createDataFrame([(i, t, 0, 0) for i, t in documents], "doc_id bigint, text string, rank int, length int")
    items = spark.createDataFrame([*queries.items()], "item_id int, text string")
    for top in (1, 7, 50):
        found = rank_documents(frame.repartition(5), items, top=top)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect()), key=str) == brute_search(documents, queries, top)
    assert rank_documents(frame.limit(0), items).count() == 0
    assert rank_documents(frame, items.limit(0)).count() == 0


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_variants(counts):
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for a, n in counts.items():
        best = min(near[a], key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best and counts[best] >= 2 * n else None

    def root(a):
        return root(form[a]) if form[a] else a

    return {(a, form[a], root(a), n, len(near[a]), counts.get(form[a])) for a, n in counts.items()}


def test_variants_equal_brute_force_however_groups_are_cut(spark, monkeypatch):
    rng = random.Random(8)
    counts = {"".join(rng.choice("abÿ") for _ in range(rng.randint(5, 9))): rng.randint(3, 60) for _ in range(700)}
    counts |= {"z" * 3000: 3, "z" * 3001: 9}
    texts = [(" ".join([word.replace("a", "A")] * n), 1) for word, n in counts.items()] + [(None, 1), ("", 1), ("abcd " * 9, 1), ("rarely rarely", 1)]
    documents = spark.createDataFrame(texts, "text string, word int")
    for rows in (spelling.GROUP_ROWS, 5):
        monkeypatch.setattr(spelling, "GROUP_ROWS", rows)
        found = spelling.spelling_variants(documents)
        assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        rows = [tuple(r) for r in found.collect()]
        assert len(rows) == len(counts) and set(rows) == brute_variants(counts)
    assert spelling.spelling_variants(documents.limit(0)).count() == 0


def test_roots_lie_at_the_end_of_long_chains(spark):
    links = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(70)], "word string, form string")
    assert {r.root for r in spelling.follow(links).collect()} == {"w70"}


def test_nearest_examples_are_those_of_a_full_comparison():
    rng = random.Random(5)
    examples = [(i, i % 2, Counter(rng.choices(range(40), k=rng.randrange(9)))) for i in range(500)]
    index = ExampleIndex({str(i): i for i in range(40)}, examples, (1.0, 1.0), 0.5)
    vectors = np.zeros((index.ids.size, 40))
    for row, i in enumerate(index.ids.tolist()):
        features, weights = index.vector(examples[i][2])
        vectors[row, features] = weights
    for _ in range(200):
        counts = Counter(rng.choices(range(40), k=rng.randint(1, 6)))
        features, weights = index.vector(counts)
        wanted = np.sort(vectors[:, features] @ weights)[::-1][:10]
        assert np.allclose(index.nearest(counts, 10)[1], wanted[wanted > 0])


def test_toxic_texts_are_told_from_clean_ones(spark):
    rng = random.Random(2)
    plain = ["".join(rng.choice("bdlmnr") + rng.choice("aeiou") for _ in range(3)) for _ in range(400)]
    insults = ["gronkface", "snivelbag", "wretchling"]  # made up for the test

    def text(toxic):
        words = rng.choices(plain, k=60) + rng.choices(insults, k=4 * toxic)
        return " ".join(rng.sample(words, len(words)))

    toxic = [int(rng.random() < 0.2) for _ in range(600)]
    rows = [(i, text(t), -1) for i, t in enumerate(toxic)] + [(None, "x", 0), (9000, None, 0), (9001, "", 0), (9002, "gronkfaces! " * 20_000, 0)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    labels = spark.createDataFrame([(i, float(t)) for i, t in enumerate(toxic[:400])] + [(None, 1.0), (3, None)], "doc_id bigint, toxic double")
    index = fit_toxicity(documents, labels)
    found = documents.select("doc_id", toxicity_column(F.col("text"), index).alias("f")).select("doc_id", "f.*").collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.3) == bool(toxic[i]) for i in range(400, 600))
    assert scores[9000] == scores[9001] == scores[None] < 0.3 <= scores[9002]
    assert all(toxic[i] for r in found if r.doc_id == 9002 for i in r.evidence)
    untaught = fit_toxicity(documents, labels.limit(0))
    assert {r[0].score for r in documents.select(toxicity_column(F.col("text"), untaught)).collect()} == {0.0}
