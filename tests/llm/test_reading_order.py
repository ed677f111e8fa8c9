"""Benchmark passages, moved middles and merged conversations against plain restatements."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from frostmart.llm import conversation_trie, decontamination, fill_in_middle

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def contamination(text, items, size):
    """Words hit, and the items they come from, by trying every window everywhere."""
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        own = words_of(passage)
        length = min(len(own), size)
        for at in range(len(own) - length + 1 if own else 0):
            for start in range(len(words) - length + 1):
                if words[start : start + length] == own[at : at + length]:
                    hit.update(range(start, start + length))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_contamination_equals_trying_every_window(spark):
    rng = Random(8)
    write = lambda n: [rng.choice(["a", "b", "Cé", "dd", "e1"]) + rng.choice(["", "x", "y"]) for _ in range(n)]
    items = [(i, " ".join(write(rng.choice([1, 2, 3, 9, 10, 11, 30])) + write(2 * (i % 2)))) for i in range(14)]
    items += [(20, items[3][1]), (21, None), (22, " ,. "), (None, items[4][1]), (100, "zz zz")]
    docs = [" ".join(write(rng.randrange(60))) for _ in range(40)]
    for _, passage in items[:14] * 2:
        cut = passage.upper().split(" ")[rng.randrange(3) :]
        docs.append(", ".join(write(rng.randrange(12)) + cut + write(rng.randrange(5))))
    docs += ["", None, "zz zz zz", "zz", items[6][1] + "\n" + items[6][1], "long " * 5000 + items[7][1]]
    rows = [(i, text, "extra") for i, text in enumerate(docs)] + [(0, docs[0], "extra"), (None, docs[45], "extra")]
    table = spark.createDataFrame(rows, "doc_id long, text string, hits string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result = decontamination.find_contamination(table, benchmark).collect()
    found = {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in result}
    named = [(i, t) for i, t in items if i is not None]
    expected = set()
    for doc_id, text, _ in rows:
        n_words, n_hit, of = contamination(text, named, 10)
        expected.add((doc_id, n_words, n_hit, tuple(of)))
    assert found == expected and len(result) == len(rows)
    assert all(sum(p.end_word - p.first_word for p in r.passages) == r.n_hit for r in result)
    assert any(r.n_hit > 10 for r in result)
    for other in (benchmark.where("item_id = 22"), benchmark.limit(0)):
        clean = decontamination.find_contamination(table, other).collect()
        assert len(clean) == len(rows) and not any(r.n_hit or r["items"] or r.passages for r in clean)
    assert decontamination.find_contamination(table.limit(0), benchmark).count() == 0


@pytest.mark.parametrize("block", [1, 5, 4096])
def test_cuts_of_a_block_tree(block):
    import numpy as np

    rng = Random(block)
    for length in (0, 1, 2, 7, 60, 300):
        text = "".join(rng.choice("aé😀\n\n") for _ in range(length))
        data = np.frombuffer(text.encode(), np.uint8)
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        tree = fill_in_middle.BlockCounts(data, block)
        assert tree.units == len(lines)
        for n in range(len(lines) + 1):
            head = "".join(lines[:n])
            assert tree.cut(n) == (len(head.encode()), len(head))


def test_moved_middles_and_the_way_back(spark):
    rng = Random(3)
    texts = ["".join(rng.choice(["ab", "é", "\n", " ", "<", "P>"]) for _ in range(rng.randrange(60))) for _ in range(60)]
    texts += ["", None, "\n", "one line", "holds <S> itself\nand more", "é\n" * 20_000]
    rows = [(i, text, "extra") for i, text in enumerate(texts)] + [(3, texts[3], "extra"), (None, "no id\nhere", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    moved = fill_in_middle.fill_in_middle(docs)
    back = moved.withColumn("back", fill_in_middle.restored_text(moved.text, moved.form)).collect()
    assert sorted((str(r.doc_id), r.back) for r in back) == sorted((str(i), t or "") for i, t, _ in rows)
    for row in back:
        lines = re.findall(r"[^\n]*\n|[^\n]+", row.back)
        digest = sha256(f"7:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        draws = [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]
        a, b = sorted(d % (len(lines) + 1) for d in draws[:2])
        prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
        if not row.back or any(mark in row.back for mark in fill_in_middle.MARKS):
            expected = row.back, "plain", None, None
        elif draws[3] % 100 < 50:
            expected = f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(prefix), len(middle)
        else:
            expected = f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(prefix), len(middle)
        assert (row.text, row.form, row.prefix_chars, row.middle_chars) == expected and row.n_units == len(lines)
    assert {r.form for r in fill_in_middle.fill_in_middle(docs, percent=0).collect()} == {"plain"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def trie_rows(conversations):
    """Nodes of the prefix tree, from every prefix of every conversation."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q and q != p)]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        rows.append((
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
            sum(len(p) == len(path) + 1 for p in below), len(leaves),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_turns", [10, 100_000])
def test_merged_conversations_equal_all_prefixes(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    rng = Random(11)
    # Made-up turns, few enough for many shared beginnings.
    conversations = {c: [(rng.choice(["user", "tool"]), rng.choice(["hi", "é", ""])) for _ in range(rng.randrange(6))] for c in range(60)}
    conversations |= {c: [("user", "hi"), ("tool", "é")] for c in range(100, 160)} | {200: [("user", str(i)) for i in range(300)]}
    rows = [(c, t if t else None, role, text or None, "extra") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "belongs to none", "extra"))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, codes string").repartition(5)
    every = spark.createDataFrame([(c,) for c in [*conversations, 0]], "conv_id long")
    found = conversation_trie.prefix_trie(turns, every)
    assert sorted(map(tuple, found.collect()), key=str) == trie_rows(conversations)
    assert conversation_trie.prefix_trie(turns.limit(0)).count() == 0
