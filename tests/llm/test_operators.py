"""Corpus operators against plain restatements, on small made-up documents with odd rows."""

from __future__ import annotations

import gzip
import os
import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from frostmart.llm import (
    bpe_encoding, fingerprints, jaccard_join, jobs, language_crf, licence_scan, line_dedup, quality_classifier,
    quality_rules, source_mixing, subwords, warc_archive,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string"


def made_up_documents():
    """Random words with exact and near copies, shared lines, and odd rows; made up for the test."""
    rng = Random(5)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 120))) for _ in range(40)]
    for base in texts[:12]:
        words = base.split(" ")
        for edits in (0, 1, 3, 6):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += ["Menu and contact page\n" + word() + "\n MENU and contact page\t" for _ in range(4)]
    texts += ["", None, " \n\t ", "one", "one", "Released under the MIT License.", "x y " * 3000]
    rows = [(i * 3, t, None, f"s{i % 3}" if i % 7 else None, None, "clash") for i, t in enumerate(texts)]
    return rows + [rows[3], (None, "a row without an id", None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicate_classes(docs, rows):
    sets = [shingle_set(r[1]) for r in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    least = {}
    for row, g in zip(rows, group):
        if row[0] is not None:
            least[g] = min(least.get(g, row[0]), row[0])
    expected = [(r[0], len(s), least.get(g)) for r, s, g in zip(rows, sets, group)]
    found = [tuple(r) for r in jaccard_join.near_duplicate_classes(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    kept = jaccard_join.keep_one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id is not null").count() == len({e[2] for e in expected if e[2] is not None})


def test_linked_sets_of_one_large_group():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 50, 60)
    sets = [np.unique(np.where(rng.random(60) < 0.1, rng.integers(0, 1 << 50, 60), base)) for _ in range(150)]
    sets += [np.unique(rng.integers(0, 1 << 50, n)) for n in range(1, 80)]
    label = jaccard_join.link_sets(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    group = np.arange(len(sets))
    for a, b in combinations(range(len(sets)), 2):
        common = len(np.intersect1d(sets[a], sets[b]))
        if common >= 0.75 * (len(sets[a]) + len(sets[b]) - common):
            group[group == group[b]] = group[a]
    assert all((label[a] == label[b]) == (group[a] == group[b]) for a, b in combinations(range(len(sets)), 2))


@pytest.mark.parametrize("rows", [4095, 4096, 5000])
def test_many_short_texts_in_one_partition(spark, rows):
    docs = spark.range(0, rows, 1, 1).selectExpr("id doc_id", "concat('one two three four five six ', id div 2) text")
    found = jaccard_join.near_duplicate_classes(docs)
    # Three shingles each; texts that differ share two of four.
    assert found.where("n_shingles <> 3 or component_id <> doc_id div 2 * 2").count() == 0
    assert found.count() == rows


def test_repeated_lines(docs, rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    order = lambda i: float("inf") if i is None else i
    holders = {}
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(order(i))
    stays = lambda i, line: len(key(line)) < 10 or min(holders[key(line)]) == order(i)
    expected = [(i, "\n".join(x for x in (t or "").split("\n") if stays(i, x))) for i, t, *_ in rows]
    result = line_dedup.drop_repeated_lines(docs)
    assert result.columns == [*docs.columns, "line_counts"]
    assert sorted(((r.doc_id, r.text) for r in result.collect()), key=str) == sorted(expected, key=str)


def test_mix_reaches_targets(docs, spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 10), (None, 500)], "source string, source_size long")
    targets = {r.source: r.target for r in source_mixing.source_targets(sizes).collect()}
    # 2,415 words by weight 3, 1, 2, 3: a and c stop at twice their size, b and null share the rest 1 to 3,
    # null stops at 1,000, and b has what is left.
    assert targets == {"a": 200.0, "b": 1195.0, "c": 20.0, None: 1000.0}
    mixed = source_mixing.mix_sources(docs)
    first, again = (sorted(map(str, m.collect())) for m in (mixed, source_mixing.mix_sources(docs)))
    assert first == again
    assert {r.mix.copies for r in mixed.collect()} <= {0, 1, 2}
    assert source_mixing.emit_copies(mixed).columns == docs.columns


def test_fingerprints_estimate_likeness(docs, spark, rows):
    found = {r.doc_id: r for r in fingerprints.edited_likeness(docs).collect()}
    ordered = sorted({r[0]: r[1] or "" for r in rows if r[0] not in (None, rows[3][0])}.items())
    for (i, text), (_, after) in list(zip(ordered, ordered[1:]))[5:60]:
        half = len(text) // 2
        assert found[i].edited == text[: len(text) - half] + after[:half]
    pairs = fingerprints.edited_likeness(docs, k=10_000)
    exact = pairs.select("text", "edited", fingerprints.resemblance(pairs.sketch, pairs.edited_sketch, 10_000).alias("near"))
    for row in exact.collect():
        a, b = shingle_set(row.text), shingle_set(row.edited)
        assert row.near == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)


def test_licence_phrases_and_changed_wording(spark):
    grant = dict(licence_scan.TEMPLATES[1:2])["mit"]
    texts = ["Some words. " + grant.replace("free of charge", "for nothing"), "MIT licenses", "the mit\nLICENSE and MIT license", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licence_scan.scan_licences(docs).collect()}
    assert [s.label for s in found[0].spans] == ["mit"] and found[0].spans[0].first_word == 2
    assert found[1].phrases == [] and found[3].n_words == 0
    assert [(p.first_word, p.last_word) for p in found[2].phrases] == [(1, 2), (4, 5)]


def test_licence_phrases_of_one_word(spark):
    docs = spark.createDataFrame([(0, "Zlib at first, then zlib"), (1, "zlib"), (2, "none"), (3, "")], "doc_id long, text string")
    found = licence_scan.scan_licences(docs, phrases={"zlib": "zlib", "MIT license": "mit"}).collect()
    assert {r.doc_id: [p.first_word for p in r.phrases] for r in found} == {0: [0, 4], 1: [0], 2: [], 3: []}


def test_token_ids_equal_the_library(docs, rows):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = bpe_encoding.Tokenizer.from_file(file)
    texts = [r[1] or "" for r in rows]
    encoded = library.encode_batch(texts, add_special_tokens=False)
    expected = [(r[0], e.ids, library.decode(e.ids, skip_special_tokens=False)) for r, e in zip(rows, encoded)]
    for result in (bpe_encoding.encode_and_decode(docs, file), bpe_encoding.decode_ids(bpe_encoding.encode_texts(docs, file), file)):
        assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)


def test_archives_round_trip(spark, scratch):
    pages = [(3, "http://a", "<p>é</p>\r\n\r\nx"), (1, "http://b\n", "<p>é</p>\r\n\r\nx"), (2, None, None), (4, "http://c", ""), (4, "http://c", "")]
    warc_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archives")
    read = warc_archive.resolve_revisits(warc_archive.read_archives(spark, f"{scratch}/archives")).collect()
    page = lambda record: record and int(record.split(":")[2])
    found = sorted((page(r.record_id), r.record_type, page(r.refers_to) or 0, bytes(r.payload).decode()) for r in read)
    assert found == sorted([
        (1, "response", 0, pages[0][2]), (3, "revisit", 1, pages[0][2]),
        (2, "response", 0, ""), (4, "revisit", 2, ""), (4, "revisit", 2, ""),
    ])
    assert all(r.payload_digest == r.computed_digest for r in read)


@pytest.mark.parametrize("packed", [False, True])
def test_archives_of_other_writers(packed):
    # A made-up archive as crawlers write them: a description first, records of several types, few headers.
    def record(headers, block):
        return f"WARC/1.0\r\n{headers}\r\ncontent-length:{len(block)}\r\n\r\n{block}\r\n\r\n".encode()

    http = "HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>hi</p>"
    records = [
        record("WARC-Type: warcinfo\r\nWARC-Record-ID: <1>\r\nContent-Type: application/warc-fields", "software: x"),
        record("WARC-Type: response\r\nWARC-Record-ID: <2>\r\nWARC-Target-URI: http://a\r\nContent-Type: application/http; msgtype=response", http),
        record("WARC-Type: resource\r\nWARC-Record-ID: <3>\r\nContent-Type: text/plain", "plain\r\n\r\ntext"),
    ]
    content = b"".join(map(gzip.compress, records) if packed else records)
    found = list(warc_archive._parse(content, True))
    assert [(r["record_type"], r["url"], r["payload"]) for r in found] == [
        ("warcinfo", None, b"software: x"), ("response", "http://a", b"<p>hi</p>"), ("resource", None, b"plain\r\n\r\ntext"),
    ]


def test_callers_columns_may_have_any_name(spark, rows):
    extra = ["row_text", "row_doc", "kept_0", "chosen", "again", "mix_size", "mix_source", "mix_part", "line_key"]
    docs = spark.createDataFrame([(r[0], r[1], r[3], *extra) for r in rows], ["doc_id", "text", "source", *extra])
    for result in (
        line_dedup.drop_repeated_lines(docs).drop("line_counts"), source_mixing.mix_sources(docs).drop("mix"),
        source_mixing.emit_copies(source_mixing.mix_sources(docs)), jaccard_join.keep_one_of_each_class(docs),
    ):
        assert result.columns == docs.columns
        assert {tuple(r) for r in result.select(extra).distinct().collect()} == {tuple(extra)}


def test_every_licence_is_found_by_its_wording(spark):
    texts = [(i, f"Some words before. {wording} And some after.", label) for i, (label, wording) in enumerate(licence_scan.TEMPLATES)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, label string")
    found = {r.doc_id: {s.label for s in r.spans} | {p.label for p in r.phrases} for r in licence_scan.scan_licences(docs).collect()}
    named = set(licence_scan.PHRASES.values())
    assert [(label, found[i]) for i, _, label in texts if label not in found[i] or len(found[i] - named - {label})] == []


def test_quality_counts_and_verdicts(spark):
    clean = [" ".join(f"w{(i * 7 + j) % 90}" for j in range(60)) for i in range(40)]
    junk = [text.replace(" ", "### ") for text in clean[:10]]
    texts = [*clean, *junk, "too short", None, "a b c d e f g h " * 5]
    docs = spark.createDataFrame([(i, t, i < 30) for i, t in enumerate(texts)], "doc_id long, text string, trusted boolean")
    ratio = quality_rules.fit_log_ratio(docs)
    found = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs, ratio).collect()}
    assert [found[i].kept for i in range(53)] == [True] * 40 + [False] * 13
    assert found[40].n_symbols == 59 * 3 and found[52].n_repeat_words == 40 and found[51].n_words == 0
    assert quality_rules.keep_quality(docs, ratio).count() == 40


def test_quality_keeps_a_clean_text_with_many_copies(spark):
    rng = Random(4)
    write = lambda: " ".join(f"w{rng.randrange(100)}" for _ in range(800))
    texts = [write() for _ in range(200)]
    copied = write()
    rows = [(i, t, i % 2 == 0) for i, t in enumerate(texts)] + [(200 + i, copied, None) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, trusted boolean").repartition(3)
    ratio = quality_rules.fit_log_ratio(docs)
    assert quality_rules.keep_quality(docs, ratio).where("doc_id >= 200").count() == 100
    once = quality_rules.fit_log_ratio(docs.where("doc_id <= 200"))
    assert np.array_equal(ratio, once)


def test_quality_without_trusted_texts(spark):
    rng = Random(6)
    write = lambda lang: " ".join(f"{lang}{rng.randrange(100)}" for _ in range(200))
    rows = [(i, write(lang), lang) for i, lang in enumerate(["aa", "bb", None] * 40)]
    docs = spark.createDataFrame([*rows, (120, "too short", "aa")], "doc_id long, text string, lang string")
    for good in ([], [i for i, _, lang in rows if lang == "aa"][:20]):
        labels = spark.createDataFrame([(i, 1) for i in good], "doc_id long, quality int")
        ratio = jobs.trusted_log_ratio(docs, labels)
        assert np.any(ratio) == bool(good)
        assert {r.doc_id for r in quality_rules.keep_quality(docs, ratio).collect()} == set(range(120))


def test_models_on_held_out_texts(spark):
    rng = Random(2)
    parts = {"aa": ["the", "ing", "wh", "ou"], "bb": ["ung", "sch", "ein", "ö"]}
    write = lambda lang: " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(30))
    texts = [(write(lang), lang) for lang in parts for _ in range(60)]
    rng.shuffle(texts)
    model = language_crf.train(pa.array([t for t, _ in texts[:80]]), [lang for _, lang in texts[:80]])
    asked = [(i, t) for i, (t, _) in enumerate(texts[80:])] + [(98, "12 34"), (99, None)]
    found = {r.doc_id: r.lang_pred for r in language_crf.identify_language(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [found[i] for i in range(40)] == [lang for _, lang in texts[80:]] and found[98] == found[99] == "und"
    quality = quality_classifier.train(pa.array([t for t, _ in texts[:80]]), np.array([lang == "aa" for _, lang in texts[:80]], int))
    scores = {r.doc_id: r.score for r in quality_classifier.score_quality(spark.createDataFrame(asked, "doc_id long, text string"), quality).collect()}
    assert np.mean([(scores[i] > 0.5) == (lang == "aa") for i, (_, lang) in enumerate(texts[80:])]) > 0.95


def test_sample_of_a_tiny_share(spark):
    labelled = spark.range(9_000_000).selectExpr("string(id) text", "'a' label")
    assert 1 <= subwords.labelled_sample(labelled, 8, 10**9).num_rows <= 20


def test_sample_has_rare_labels_and_no_copies(spark):
    texts = spark.range(100_000).selectExpr("string(id) text", "if(id < 20, 'rare', 'common') label")
    once = subwords.labelled_sample(texts, 200, 10**9)
    assert once["label"].to_pylist().count("rare") == 20 and 120 <= once.num_rows <= 280
    drawn = next(t for t, label in zip(once["text"].to_pylist(), once["label"].to_pylist()) if label == "common")
    copies = spark.range(50_000).selectExpr(f"'{drawn}' text", "'common' label")
    assert subwords.labelled_sample(texts.union(copies), 200, 10**9).equals(once)


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame([], SCHEMA)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labelled = spark.createDataFrame([], "text string, label string")
    results = [
        jaccard_join.near_duplicate_classes(docs), line_dedup.drop_repeated_lines(docs), source_mixing.mix_sources(docs),
        fingerprints.edited_likeness(docs), licence_scan.scan_licences(docs), bpe_encoding.encode_and_decode(docs, file),
        language_crf.identify_language(docs, language_crf.fit_language_model(labelled)),
        quality_classifier.score_quality(docs, quality_classifier.fit_quality_model(labelled.selectExpr("text", "1 label"))),
    ]
    assert [r.count() for r in results] == [0] * len(results)
