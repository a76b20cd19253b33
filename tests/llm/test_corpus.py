"""Corpus operators against plain Python on small made-up texts, odd rows included."""

import os
import random
import re
import textwrap
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from platelens.llm import bpe, decontaminate, licenses, neardup, pii, quality, substring, token_files, toxicity, url_lists
from platelens.llm.text import share

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me") for b in ("ra", "so", "ti", "nu", "ve", "")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, a shared passage, nulls, a repeated row, a null id and a column that clashes."""
    shared, base = prose(1, 30), prose(2, 200)
    near = base.split()
    near[100] = "other"
    rows = [(1, prose(3, 60) + " " + shared), (2, shared + " " + prose(4, 50)), (3, base), (4, base), (5, " ".join(near)),
            (6, None), (7, ""), (7, ""), (8, "word " * 90), (9, "a b  c\n\n d\t<|endoftext|> é漢 12"), (None, prose(5, 40))]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string")


def test_repeats_match_brute_force(docs):
    seen, expected = set(), []
    for i, text in sorted(((r.doc_id, r.text) for r in docs.distinct().collect()), key=lambda r: (r[0] is not None, r[0] or 0)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for p in range(len(words) - 19):
            if (window := tuple(words[p:p + 20])) in seen:
                gone |= set(range(p, p + 20))
            seen.add(window)
        expected.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = {tuple(r) for r in substring.remove_repeats(docs).collect()}
    assert got == set(expected) and any(n for _, _, n, _ in expected)


def test_near_duplicates(docs):
    got = {(r.doc_id, r.group, r.kept) for r in neardup.near_duplicates(docs).collect()}
    assert {(3, 3, True), (4, 3, False), (5, 3, False), (1, 1, True), (2, 2, True), (6, 6, True), (7, 6, False), (None, None, True)} <= got


def test_near_duplicates_in_a_large_group_of_edited_copies(spark):
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("abcdefghij"), 6))
    first = [word() for _ in range(150)]
    texts = []
    for edits in rng.integers(1, 12, 150):
        copy = list(first)
        for at in rng.integers(0, 150, edits):
            copy[at] = word()
        texts += [" ".join(copy), " ".join([*copy, word()])]  # each has a partner, near the centre or not
    found = neardup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    group = {r["doc_id"]: r["group"] for r in found}
    assert len(group) == 300 and all(group[i] == group[i + 1] for i in range(0, 300, 2))
    assert len(set(group.values())) > 10


def test_tokens_match_the_library_and_decode(docs, spark, scratch):
    from tokenizers import Tokenizer
    spec = bpe.read_tokenizer()
    library = Tokenizer.from_str(spec)
    expected = lambda text: library.encode(text or "", add_special_tokens=False).ids
    for r in bpe.decode_ids(bpe.encode_texts(docs, spec), spec).collect():
        assert r.ids == expected(r.text) and r.decoded == (r.text or "")
    for r in bpe.round_trip(docs, spec).collect():
        assert r.ids == expected(r.text) and r.decoded == (r.text or "")
    token_files.write_token_files(docs, f"{scratch}/ids", spec, end_id=2, segment_ids=50)
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    assert sorted((r.doc_id or 0, r.ids) for r in rows) == sorted((r.doc_id or 0, expected(r.text) + [2]) for r in docs.collect())


def test_lookahead_settles_tokens():
    rng = random.Random(5)
    for _ in range(60):
        tokens, pairs = {i: bytes([97 + i]) for i in range(3)}, []
        for _ in range(rng.randint(1, 9)):
            a, b = rng.choice([*tokens]), rng.choice([*tokens])
            if tokens[a] + tokens[b] not in tokens.values():
                tokens[len(tokens)] = tokens[a] + tokens[b]
                pairs.append((a, b, len(tokens) - 1))
        merges = bpe.Merges(tokens, pairs)
        data = bytes(rng.choice(b"abc") for _ in range(80))
        whole = bpe.merge(data, np.array([80]), merges)[0].tolist()
        assert np.concatenate([*bpe.encode_stream([data[:9], data[9:]], merges, 2)]).tolist() == whole


@pytest.mark.parametrize("values", [[], [0], [3, 3, 3], [*range(0, 9000, 7)], [5, 10**12]])
def test_elias_fano(values):
    packed = token_files.EliasFano.from_bytes(token_files.EliasFano.of(np.array(values, np.int64)).to_bytes())
    assert packed.values().tolist() == values == [packed.select(i) for i in range(len(values))]


def test_passages_are_found_despite_substitutions(spark):
    item = prose(9, 30).split()
    changed = item[:]
    changed[4] = changed[11] = changed[20] = "zz"
    rows = [(1, prose(10, 50) + " " + " ".join(changed)), (2, prose(11, 90)), (3, None), (4, " ".join(item[:9]))]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (10**6, 5):
        got = {r.doc_id: r.item for r in decontaminate.find_passages(texts, bench, block_words=size).collect()}
        assert got == {1: 7, 2: None, 3: None, 4: None}


def test_passages_do_not_depend_on_the_number_of_blocks(spark):
    long, short = prose(70, 13).split(), prose(71, 10).split()
    hit, miss = [*long[:4], "other", *long[5:9], "other", *long[10:]], [*short[:9], "other"]  # 11 of 13 agree, and 9 of 10
    texts = [(1, " ".join([prose(72, 30), *hit, prose(73, 9), *miss])), (2, " ".join(miss)), (3, "word " * 9000), (4, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    bench = spark.createDataFrame([(5, " ".join(long)), (6, " ".join(short)), (7, "word " * 300), (8, " ".join(long)), (9, prose(74, 40))],
                                  "item_id long, text string")
    found = [sorted(map(tuple, decontaminate.find_passages(docs, bench, keep=["doc_id"], block_words=size).collect()))
             for size in (2_000_000, 100, 20)]
    assert found[0] == found[1] == found[2]
    assert found[0][0] == (1, True, 0.9, 2, 5, 11 / 13, 30) and not found[0][1][1] and found[0][2][:5] == (3, True, 1.0, 1, 7)


def test_masks_cover_two_substitutions():
    fits = lambda gone: any(all(p + i not in gone for i, c in enumerate(m) if c == "1")
                            for m in decontaminate.MASKS for p in range(14 - len(m)))
    assert all(fits({a, b}) for a in range(13) for b in range(13))


def test_personal_data(spark):
    # Made-up addresses and numbers.
    text = "write x.y@mail.example.com or +1 (555) 010-9999 from 10.0.0.256 and 10.0.0.1, card 4111 1111 1111 1111."
    texts = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = pii.find_personal_data(texts)
    spans = {r.doc_id: [text[s.start:s.end] for s in r.pattern_spans] for r in found.collect()}
    assert spans == {1: ["x.y@mail.example.com", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999"], 2: [], 3: []}
    masked = {r.doc_id: r.text for r in pii.mask_spans(found.withColumn("spans", F.col("pattern_spans"))).collect()}
    assert masked[1] == "write [email] or [phone] from 10.0.0.256 and [ip], card [card]." and masked[2] is None


def test_rare_personal_data_teaches_the_random_field(spark):
    # Made-up numbers, few among many years.
    rows = [(i, f"{prose(i, 6)} in {1000 + i} {prose(-i, 6)}") for i in range(3000)]
    rows += [(5000 + i, f"{prose(i, 6)} call +1 (555) 010-{9000 + 7 * i} {prose(-i, 6)}") for i in range(4)]
    bare = f"{prose(1, 6)} call (555) 010-1234 {prose(2, 6)}"
    found = pii.find_personal_data(spark.createDataFrame([*rows, (9000, bare)], "doc_id long, text string")).where("doc_id = 9000 or size(spans) > 0").collect()
    assert [bare[s.start:s.end] for r in found if r.doc_id == 9000 for s in r.spans] == ["(555) 010-1234"]
    assert len(found) == 5


def test_segments_hold_numbers_written_in_pairs():
    text = "call +33 6 12 34 56 78 now"  # a made-up number
    assert (1, 7, pii.KINDS.index("phone") + 1) in pii.known_segments(text, [m.span() for m in re.finditer(r"\S+", text)])


def test_licenses(spark):
    texts = spark.createDataFrame([(1, "x\nReleased under the MIT License"), (2, "CC BY-NC 4.0"), (3, None), (
        4, "Redistribution and use in source or binary forms with or without modification are permitted provided that following conditions are met")],
        "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.n_phrases, r.first_word) for r in licenses.scan_licenses(texts).collect()}
    assert got == {1: (["mit"], 1, 4), 2: (["cc-by"], 1, 0), 3: ([], 0, None), 4: (["bsd"], 0, None)}


def test_wrapped_licenses(spark):
    wrap = lambda text: "\n".join(f" * {line}" for line in textwrap.wrap(f"{prose(1, 20)}. {text}. {prose(2, 20)}", 60))
    texts = [wrap(notice.text) for notice in licenses.TEMPLATES]
    scattered = "\n".join(f"{w} {prose(i, 12)}" for i, w in enumerate(licenses.TEMPLATES[3].text.split()))
    rows = spark.createDataFrame([*enumerate(texts), (99, scattered)], "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(rows).collect()}
    assert all(notice.label in got[i] for i, notice in enumerate(licenses.TEMPLATES)) and got[99] == []


def test_similar_notices_keep_their_own_labels(spark):
    lesser = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}\n" \
             "General Public License as published by the Free Software Foundation"
    texts = {"Released under the Apache License": ["apache"], "Released under the BSD license": ["bsd"],
             "Released under the MIT License.": ["mit"], lesser.format("Lesser"): ["lgpl"], lesser.format("Affero"): ["agpl"],
             lesser.format(""): ["gpl"], lesser.format("Lesser").replace("\n", " "): ["lgpl"], "Released under the new management": [],
             "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": ["cc-by-sa"]}
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(rows).collect()}
    assert got == dict(enumerate(texts.values()))


def test_toxicity_on_held_out_texts(spark):
    rows = [(i, prose(i, 60) + (" awful" if i % 4 == 0 else "") + " " + prose(-i, 9), int(i % 4 == 0)) for i in range(200)]
    texts = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, toxic int")
    got = toxicity.score_toxicity(texts.drop("toxic"), texts.select("doc_id", "toxic"), usable=F.col("doc_id") < 120).collect()
    assert all(r.predicted == int(r.doc_id % 4 == 0 and r.doc_id < 900) for r in got)


def test_exact_neighbours():
    rng = np.random.default_rng(1)
    examples = [(i, i % 2, 1.0, {int(t): int(rng.integers(1, 4)) for t in rng.choice(30, 4, False)}) for i in range(300)]
    index = toxicity.build_index(examples, rng.random(30) + 0.5, size=16)
    query = {1: 2, 7: 1, 12: 1}
    vector = np.zeros(30)
    vector[[1, 7, 12]] = np.array([1 + np.log(2), 1, 1]) * index.idf[[1, 7, 12]]
    cosines = np.sort(vector / np.linalg.norm(vector) @ index.weights)[::-1][:10]
    assert np.allclose(index.nearest(query, 10)[1], cosines)


def test_exact_neighbours_by_rare_words():
    rng = np.random.default_rng(2)
    examples = [(i, i % 2, 1.0, {int(t): int(rng.integers(1, 4)) for t in (2000 * rng.random(40) ** 3).astype(int)}) for i in range(300)]
    idf = rng.random(2000) + 0.5
    index = toxicity.build_index(examples, idf, size=16)
    assert 0 < len(index.weights) < 2000
    vectors = np.zeros((300, 2000))
    for i, _, _, counts in examples:
        vectors[i, list(counts)] = (1 + np.log(list(counts.values()))) * idf[list(counts)]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    for i in range(0, 300, 30):
        found, cosines = index.nearest(examples[i][3], 10)
        assert index.ids[found[0]] == i and np.allclose(cosines, np.sort(vectors @ vectors[i])[::-1][:10], atol=1e-5)


def test_a_copy_of_a_toxic_example_is_toxic_whatever_its_words(spark):
    rows = [(i, prose(i, 60) + (" awful" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(120)]
    rare = " ".join(f"{a}{b}q" for a in "abcde" for b in "vwxyz")
    texts = spark.createDataFrame([*rows, (500, rare, 1), (501, rare, None)], "doc_id long, text string, toxic int")
    got = toxicity.score_toxicity(texts.drop("toxic"), texts.select("doc_id", "toxic")).where("doc_id = 501").first()
    assert got.predicted == 1 and got.evidence[0] == 500


def test_quality_rules(spark):
    rows = [(i, prose(i, 60) if i % 3 else " ".join(w + "##" for w in prose(i, 60).split()), int(i % 3 > 0)) for i in range(150)]
    texts = spark.createDataFrame([*rows, (900, None, None), (901, "a b c a b c", 1)], "doc_id long, text string, quality int")
    counted = quality.text_statistics(texts)
    assert tuple(counted.where("doc_id = 901").first()) == (901, 6, 6, 0, 0, 6)
    rules = quality.learn_rules(counted.join(texts.where("quality is not null"), "doc_id").select(*counted.columns[1:], F.col("quality").alias("good")))
    kept = {r.doc_id: r.kept for r in counted.withColumn("kept", quality.verdict(rules)).collect()}
    assert all(kept[i] == bool(good) for i, _, good in rows)


def test_url_lists(spark):
    entries = spark.createDataFrame([("bad.example", "spam", "2026-01-10", True), ("bad.example", "spam", "2026-02-10", False),
                                     ("ok.example/ads", "ads", "2026-01-01", True), (None, "x", None, None)],
                                    "pattern string, category string, day string, listed boolean") \
        .select("pattern", "category", F.to_timestamp("day").alias("changed_at"), "listed")
    pages = [(1, "http://www.bad.example/x", "2026-01-09"), (2, "http://www.bad.example/x", "2026-01-10"), (3, "https://bad.example", "2026-02-10"),
             (4, "http://ok.example/ads/1", "2026-03-01"), (5, "http://ok.example/adsense", "2026-03-01"), (6, None, None)]
    captures = spark.createDataFrame(pages, "page_id long, url string, day string").select("page_id", "url", F.to_timestamp("day").alias("fetched_at"))
    got = {r.page_id: r.pattern for r in url_lists.judge_captures(captures, entries).collect()}
    assert got == {1: None, 2: "bad.example", 3: None, 4: "ok.example/ads", 5: None, 6: None}


def test_every_capture_is_judged_by_itself(spark):
    entries = spark.sql("select 'bad.example' pattern, 'spam' category, timestamp'2026-02-01' changed_at, true listed")
    captures = spark.sql("select * from values (1L, 'http://bad.example/', timestamp'2026-01-01'), (1L, 'http://bad.example/', "
                         "timestamp'2026-03-01'), (1L, 'http://bad.example/', timestamp'2026-03-01') t(page_id, url, fetched_at)")
    assert sorted(r.blocked for r in url_lists.judge_captures(captures, entries).collect()) == [False, True, True]


def test_url_lists_with_deep_folders(spark):
    entries = spark.sql("select 'deep.example/a/b/c/d/e/' pattern, 'spam' category, timestamp'2026-01-01' changed_at, true listed")
    pages = [(1, "http://deep.example/a/b/c/d/e/f.html"), (2, "http://deep.example/a/b/c/d/x"), (3, "http://deep.example/a/b/c/d/e")]
    captures = spark.createDataFrame(pages, "page_id long, url string").withColumn("fetched_at", F.to_timestamp(F.lit("2026-02-01")))
    got = {r.page_id: r.pattern for r in url_lists.judge_captures(captures, entries).collect()}
    assert got == {1: "deep.example/a/b/c/d/e", 2: None, 3: "deep.example/a/b/c/d/e"}
    assert not any(r.blocked for r in url_lists.judge_captures(captures, entries.where("false")).collect())


@pytest.mark.parametrize("operator", [substring.remove_repeats, neardup.near_duplicates, licenses.scan_licenses, pii.find_personal_data,
                                      quality.text_statistics])
def test_empty_table(docs, operator):
    assert operator(docs.where("false")).count() == 0


def test_many_new_runs_take_little_memory_at_once():
    merges = bpe.Merges.read(bpe.read_tokenizer())
    runs = [f" word{i}" for i in range(100_000)]
    expected = [ids for i in range(0, len(runs), 999) for ids in bpe.encode_runs(runs[i:i + 999], merges)]
    tracemalloc.start()
    found = bpe.encode_runs(runs, merges)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == expected
    assert peak < 40_000_000


def test_similar_texts_that_meet_in_several_buckets_are_paired_once(spark):
    rows = [(band, text, 10.0, -6, [1, 2, 3], text, 1, 99.0) for band in (1, 2, 3) for text in (7, 8)] \
        + [(3, 9, 10.0, -3, [3], 9, 1, 99.0), (2, 5, 10.0, -3, [2], 7, 1, 99.0)]  # 5 is in a group with 7
    members = spark.createDataFrame(rows, "band long, text long, weight double, late long, bands array<long>, group long, "
                                          "own long, room double")
    assert sorted(map(tuple, neardup.pairs_with(members, members).collect())) == [(5, 8), (7, 8), (7, 9), (8, 9)]


def test_workers_hold_a_shared_value_once(spark):
    shared = share(spark, b"x" * 1000)

    def look(batches):
        import pyarrow as pa
        for batch in batches:
            shared()
            held = shared.__closure__[0].cell_contents.value
            yield pa.RecordBatch.from_arrays([pa.array([",".join(sorted(held))])], names=["held"])

    assert {r.held for r in spark.range(1).mapInArrow(look, "held string").collect()} == {"value"}


def test_common_runs_stay_known_and_rare_ones_are_forgotten():
    encoded = []
    runs = bpe.Runs(lambda new: encoded.extend(new) or [b"\0\0\0\0"] * len(new), {}, "<i4", remembered=3)
    for i in range(20):
        runs.texts([f"first common rare{i} odd{i}"])
    assert encoded.count(" common") == 1
    assert len(runs.seen.values) + len(runs.seen.older) <= 12
