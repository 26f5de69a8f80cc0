"""Operators that bring rows together, against brute-force versions. All rows are made up for the tests."""

import random
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from planwright.llm.components import connected_components
from planwright.llm.reply_trees import escape, format_reply_trees, format_turns, read_turns, unescape
from planwright.llm.revisits import canonical_url, resolve_revisits
from planwright.llm.simhash_dedup import keep_one_per_component, near_links, simhash_components
from planwright.llm.virtual_slots import edit_map, place_records, read_map, slot_shares, store_map, with_slots
from planwright.session import run_dir


def brute_components(links):
    label = {x: x for link in links for x in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {x: low for x, low in label.items() if x != low}


def test_components_of_random_graphs_and_long_chains(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(1000 + i, 1001 + i) for i in range(100)] + [(5, 5)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == brute_components(links) and len(found) == len(brute_components(links))
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_near_links_connect_what_brute_force_connects(spark):
    rng = np.random.default_rng(6)
    centres = rng.integers(-(2**63), 2**63 - 1, 300)
    prints = set(centres.tolist())
    for centre in centres[:3]:  # dense groups, the case of many near copies
        for _ in range(400):
            flips = rng.choice(63, rng.integers(1, 8), replace=False)
            prints.add(int(centre) ^ int(sum(1 << int(b) for b in flips)))
    values = np.array(sorted(prints), np.int64)
    near = np.bitwise_count(values[:, None] ^ values) <= 4
    wanted = brute_components([(int(values[i]), int(values[j])) for i, j in zip(*np.nonzero(np.triu(near, 1)))])
    links = [tuple(r) for r in near_links(spark.createDataFrame([(int(v),) for v in values], "fingerprint bigint")).collect()]
    assert all(bin((a ^ b) & (2**64 - 1)).count("1") <= 4 for a, b in links)
    assert brute_components(links) == wanted and len(links) < 15 * len(values)


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    texts = [long, long, long.replace("word77 ", "other "), None, "", " \n", "alone here", "ALONE\there"]
    rows = [(i, t, 1, 0) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint int, copy_id bigint")
    groups = {r.doc_id: r.component_id for r in simhash_components(documents).collect()}
    assert groups == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 3, 6: 6, 7: 6}
    kept = keep_one_per_component(documents)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {0, 3, 6}
    assert simhash_components(documents.limit(0)).count() == 0


def test_slots_balance_bytes_and_move_little(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"key{i}", 10 + i % 50) for i in range(3000)] + [(9001, None, 5), (9002, None, 5)]
    records = spark.createDataFrame(rows, "id bigint, key string, n bigint")
    slotted = with_slots(records, "id", F.col("key"), F.col("n"), 4)
    assert set(slotted.columns) == {"id", "size", "slot", "part"}
    shares = slot_shares(slotted)
    folder = run_dir(spark, "slot-map-test")
    placed = place_records(slotted, store_map(spark, edit_map(shares, 4), folder, 1), ["id"]).collect()
    total = sum(n for _, _, n in rows)
    for shard in range(4):
        own = [r for r in placed if r.shard == shard]
        assert abs(sum(r.size for r in own) - total / 4) < 0.02 * total
        assert sorted(r.position for r in own) == list(range(len(own)))
    before = read_map(spark, folder, 1)
    after = {(s.slot, s.part): s.shard for s in edit_map(shares, 5, before)}
    moved = sum(s.bytes for s in shares if after[s.slot, s.part] != before[s.slot, s.part])
    assert moved < 0.3 * total
    assert with_slots(records.limit(0), "id", F.col("key"), F.col("n"), 4).count() == 0


def test_a_split_slot_keeps_its_records_when_it_grows(spark):
    def records(rows):  # every other record has the same key
        return spark.range(rows).select("id", F.when(F.col("id") % 2 == 1, F.col("id")).alias("key"), F.lit(10).alias("n"))

    def shard_of(slotted, shards, current=None):
        placed = edit_map(slot_shares(slotted), shards, current)
        at = {(s.slot, s.part): s.shard for s in placed}
        return at, {r.id: at[r.slot, r.part] for r in slotted.collect()}

    first, before = shard_of(with_slots(records(4000), "id", F.col("key"), F.col("n"), 4), 4)
    assert len({part for _, part in first}) == 16
    same, unmoved = shard_of(with_slots(records(4000), "id", F.col("key"), F.col("n"), 4, current=first), 4, first)
    assert sum(before[i] != unmoved[i] for i in before) < 400
    # more shards would ask for 20 parts: each of the 16 is halved, and about a fifth of the records move
    grown = with_slots(records(4000), "id", F.col("key"), F.col("n"), 5, current=first)
    second, after = shard_of(grown, 5, first)
    assert len({part for _, part in second}) == 32
    assert sum(before[i] != after[i] for i in before) < 0.3 * len(before)
    # fewer shards would ask for fewer parts: those of the map stay
    fewer = with_slots(records(4000), "id", F.col("key"), F.col("n"), 2, current=second)
    assert fewer.agg(F.max("part")).first()[0] == 31


def test_escaping_is_reversible():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(["<", "[", "\\", "|", "s>", "/s>", "INST]", "/INST]", "x", "\n", "turn|>", "end|>"], k=8))
        assert unescape(escape(text)) == text
        turns = [("user", text), ("assistant", text)]
        formatted, mask = format_turns(turns)
        assert read_turns(formatted) == turns
        assert "".join(unescape(formatted[s : s + n]) for s, n in mask) == text


def test_best_branch_of_each_tree(spark):
    rows = [
        ("t", 1, None, "user", "q", 0.0),
        ("t", 2, 1, "assistant", "bad", 0.1),
        ("t", 3, 1, "assistant", "good", 0.9),
        ("t", 4, 3, "user", "thanks", 0.5),
        ("t", 4, 3, "user", "thanks", 0.5),
        ("lone", 1, 77, None, None, None),
        (None, 1, None, "user", "no tree id", 0.2),
        ("loop", 1, 2, "user", "a", 0.0),
        ("loop", 2, 1, "user", "b", 0.0),
        ("loop", 3, 1, "user", "c", 0.0),
        *[("deep", i, i - 1 if i else None, "user", str(i), 0.0) for i in range(40)],
    ]
    messages = spark.createDataFrame(rows, "tree_id string, message_id bigint, parent_id bigint, role string, text string, score double")
    found = {r.tree_id: [t for _, t in read_turns(r.formatted)] for r in format_reply_trees(messages, score_col="score").collect()}
    assert found == {"t": ["q", "good", "thanks"], "lone": [""], None: ["no tree id"], "deep": [str(i) for i in range(40)]}
    both = format_reply_trees(messages.where("tree_id = 't'"), score_col="score", branches=2).collect()
    assert {(r.branch_rank, r.leaf_id) for r in both} == {(1, 4), (2, 2)}
    assert format_reply_trees(messages.limit(0)).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    def at(day, hour=0):
        return datetime(2024, 1, day, hour)

    rows = [
        (1, "response", "http://www.A.org/x/", at(1), {"ETag": "1", "Content-Type": "text/html", "Age": "1"}),
        (2, "response", "https://a.org/x", at(5), {"ETag": "2", "Last-Modified": "m"}),
        (3, "revisit", "https://a.org:443/x#f", at(3), {"etag": "W/1", "Content-Type": "no", "Age": "9"}),
        (4, "revisit", "a.org/x", at(5, 1), {"ETag": "1"}),
        (5, "revisit", "a.org/x", at(6), {"Last-Modified": "m"}),
        (6, "revisit", "a.org/x", at(1), None),
        (7, "revisit", None, at(9), {"ETag": "1"}),
        (8, "revisit", "a.org/x", None, {"ETag": "2"}),
        (9, "revisit", "a.org/x", at(7), {}),
        (10, "request", "a.org/x", at(7), {}),
    ]
    records = spark.createDataFrame(rows, "record_id bigint, record_type string, url string, fetched_at timestamp, headers map<string,string>")
    found = {r.record_id: r for r in resolve_revisits(records).collect()}
    assert {k: (r.status, r.response_id) for k, r in found.items()} == {
        3: ("resolved", 1),
        4: ("changed", None),
        5: ("resolved", 2),
        6: ("unmatched", None),
        7: ("unmatched", None),
        8: ("unmatched", None),
        9: ("unverified", 2),
    }
    assert found[3].headers == {"etag": "W/1", "content-type": "text/html", "age": "9"}
    assert resolve_revisits(records.limit(0)).count() == 0
    assert records.limit(1).select(canonical_url(F.col("url"))).first()[0] == "a.org/x"
