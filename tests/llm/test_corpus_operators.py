"""Corpus operators against plain Python versions, on small texts invented for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hourwise.llm import (bpe, components, decontaminate, interpolation, jaccard, licenses,
                          line_dedup, quality, shuffling, url_filter, warc)
from hourwise.llm.jobs import PIECE_MODEL, WORD_VOCABULARY, tokenizer_file
from hourwise.session import scratch_dir

WORD = re.compile("[^\x20\x09-\x0D]+")
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def made_up_texts(seed: int = 7) -> list[str | None]:
    """Random prose with copies, near copies, shared lines, and odd rows."""
    rng = random.Random(seed)
    stock = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 9))) for _ in range(400)]
    line = "This Line is shared by Many texts"
    texts: list[str | None] = []
    for _ in range(40):
        words = rng.choices(stock, k=rng.randint(1, 300))
        texts.append(" ".join(words))
        if rng.random() < 0.5:
            texts.append(" ".join(words[:-1] + ["changed"]))
            texts.append(f"{line.upper()}\n" + " ".join(words) + f"\n\t{line} \n{line}")
    return texts + [None, "", " \n\t", "a", "a a a a a a", texts[0], "x" * 50_000, "É\n\n\r\n"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_lines string"
                                 ).repartition(4).cache()


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_repeated_lines_stay_in_the_first_document(docs, texts, empty):
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[line.strip(" \t\n\v\f\r").translate(FOLD)].add(i)
    expected = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            key = line.strip(" \t\n\v\f\r").translate(FOLD)
            if len(key) < 10 or len(holders[key]) < 2 or min(holders[key]) == i:
                kept.append(line)
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    out = line_dedup.dedup_lines(docs, "doc_id", "text")
    assert {r.doc_id: (r.text or "", r.n_lines, r.n_dropped) for r in out.collect()} == expected
    assert line_dedup.dedup_lines(empty, "doc_id", "text").count() == 0


def test_lines_of_rows_without_an_id_pass(spark):
    line = "a line of more than ten letters"
    rows = spark.createDataFrame([(None, line), (1, line), (1, line), (2, line)],
                                 "id bigint, text string")
    out = line_dedup.dedup_lines(rows, "id", "text")
    assert Counter((r.id, r.n_dropped) for r in out.collect()) == {
        (None, 0): 1, (1, 0): 2, (2, 1): 1}


@pytest.mark.parametrize("percent,size", [(80, 5), (85, 4)])
def test_near_duplicates_match_all_pairs(docs, texts, percent, size):
    sets = {}
    for i, text in texts.items():
        w = WORD.findall((text or "").translate(FOLD))
        sets[i] = ({tuple(w[k:k + size]) for k in range(len(w) - size + 1)}
                   or ({tuple(w)} if w else set()))
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    out = jaccard.near_duplicates(docs, "doc_id", "text", percent, size)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out.collect()} == {
        i: (len(s), find(i)) for i, s in sets.items()}


def test_blocks_of_one_cluster_find_the_same_groups(docs, monkeypatch):
    def groups():
        out = jaccard.near_duplicates(docs, "doc_id", "text")
        return sorted((r.doc_id, r.component_id) for r in out.collect())

    whole = groups()
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 300)
    assert groups() == whole


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 9)] + [(500, 500)]
    found = components.connect(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert {r.id: r.component for r in found.collect()} == {
        **{i: 0 for i in range(21)}, **{100 + i: 100 for i in range(9)}}


def test_model_scores_beat_unigrams_on_held_out_texts(docs, texts, empty):
    split = docs.withColumn("training", F.col("doc_id") % 5 != 0)
    out = {r.doc_id: r for r in
           interpolation.score_texts(split, "doc_id", "text", "training").collect()}
    tokens = {i: WORD.findall((t or "").translate(FOLD)) + [None] for i, t in texts.items()}
    counts = Counter(w for i, t in tokens.items() if i % 5 for w in t)
    n, v = sum(counts.values()), len(counts)
    for i, t in tokens.items():
        assert (out[i].held_out, out[i].n_tokens, out[i].train_tokens) == (i % 5 == 0, len(t), n)
        assert out[i].n_known == sum(counts[w] > 0 for w in t)
        assert out[i].base_score == pytest.approx(
            sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t))
    held = [r for r in out.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    nothing = empty.withColumn("training", F.lit(True))
    assert interpolation.score_texts(nothing, "doc_id", "text", "training").count() == 0


def test_benchmark_items_are_found_in_any_case_and_clean_texts_left(spark):
    rng = random.Random(3)
    stock = ["".join(rng.choices("abcdefghi", k=6)) for _ in range(3000)]
    items = [(i, " ".join(rng.choices(stock, k=n))) for i, n in enumerate([6, 9, 15, 31, 60])]
    filler = [" ".join(rng.choices(stock, k=80)) for _ in range(12)]
    rows = [(i, f"{filler[i]} {text.upper()}!! {filler[i + 5]}") for i, text in items]
    rows += [(100 + i, f) for i, f in enumerate(filler)] + [(200, None), (201, "")]
    found = decontaminate.find_items(spark.createDataFrame(rows, "id bigint, text string"), "id",
                                     "text", spark.createDataFrame(
                                         items + [(9, None)], "item_id bigint, text string"),
                                     "item_id", "text")
    assert {(r.id, r.item, r.first_word) for r in found.collect()} == {
        (i, i, 80) for i, _ in items}


def test_changed_copies_are_found_however_often_an_item_or_its_parts_occur(spark):
    rng = random.Random(4)
    stock = ["".join(rng.choices("abcdefghi", k=6)) for _ in range(3000)]
    frame = rng.choices(stock, k=53)                    # opens each of four further items
    words = [rng.choices(stock, k=59)] + [frame + rng.choices(stock, k=6) for _ in range(4)]
    copies = [w[:12] + ["changed"] + w[13:] for w in words]
    docs = spark.createDataFrame(
        [(i, " ".join(rng.choices(stock, k=40 + j) + w + rng.choices(stock, k=40)))
         for j in range(3) for i, w in enumerate(copies)], "id bigint, text string")
    once = [(i, " ".join(w)) for i, w in enumerate(words)]
    again = once + [(10 * k, f"{once[0][1].upper()}.") for k in (1, 2)]

    def found(items):
        table = spark.createDataFrame(items, "item_id bigint, text string")
        out = decontaminate.find_items(docs, "id", "text", table, "item_id", "text")
        return Counter((r.id, r.item, round(r.similarity, 9)) for r in out.collect())

    single, repeated = found(once), found(again)
    assert {(i, item): n for (i, item, _), n in single.items() if i == item} == {
        (i, i): 3 for i in range(5)}
    assert single == Counter({k: n for k, n in repeated.items() if k[1] < 10})
    assert sum(n for k, n in repeated.items() if k[1] >= 10) == 6


def test_fingerprints_within_the_radius_are_all_retrieved():
    import numpy as np
    rng = np.random.default_rng(5)
    shingles = rng.integers(0, 1 << 63, 400).astype(np.uint64)
    index = decontaminate.ItemIndex(shingles, np.array([0, 400]), np.array([0]), 7)
    flips = [sum(1 << int(b) for b in rng.choice(64, k, replace=False)) for k in (0, 1, 2, 3)]
    for flip in flips:
        given, stored = index.near(index.prints ^ np.uint64(flip))
        assert set(range(len(index.prints))) <= set(given[given == stored].tolist())


def test_tokens_equal_those_of_the_tokenizers_library(spark, docs):
    import tokenizers
    vocabulary = tokenizer_file(WORD_VOCABULARY).decode("utf-8")
    library = tokenizers.Tokenizer.from_str(vocabulary)
    pool = "aaabbAB é́ßİΣσςñ 12½  'sS'LL_.-日本😀\t\n"
    rng = random.Random(1)
    odd = ["".join(rng.choices(pool, k=40)) for _ in range(300)] + [
        "a<|endoftext|>b", "aaaaaaaa" * 9, None, "ΑΣ",
        "ab\u209fc \u0558x \ua7cbY \U000323b0 \U00010d50z",      # in no or only in recent Unicode
        "".join(rng.choices("etaoinß", k=200_000)), "a" * 2001 + " " + "ab" * 999]
    rows = spark.createDataFrame(list(enumerate(odd)), "id int, text string").union(
        docs.select(F.col("doc_id").cast("int") + 1000, "text"))
    out = bpe.decode_texts(bpe.encode_texts(rows, "text", vocabulary), "token_ids", vocabulary)
    for r in out.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("limit", [licenses.MAX_TEMPLATE_KEYS, 10])
def test_licence_notices_with_their_version(spark, monkeypatch, limit):
    monkeypatch.setattr(licenses, "MAX_TEMPLATE_KEYS", limit)
    rows = [(1, "Words before.\nThis work is licensed under the GNU General Public License, "
                "version 3.\nWords after it."),
            (2, "released UNDER the MIT license"), (3, None), (4, ""), (5, "no notice in here at all"),
            (6, "Licensed under CC BY-NC 4.0. And Licensed under the Apache License, Version 2.0")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "id int, text string"), "id",
                                   "text", licenses.notices(spark))
    assert {(r.id, r.license, r.first_word) for r in found.collect()} == {
        (1, "GPL-3.0", 2), (2, "MIT", 0), (6, "CC-BY-NC-4.0", 0), (6, "Apache-2.0", 8)}


def test_standard_notices_are_told_apart(spark):
    program = ("This {0} is free software; you can redistribute it and/or modify it under the terms "
               "of the GNU {1}as published by the Free Software Foundation; {2}.")
    later = "either version {} of the License, or (at your option) any later version"
    # Standard wordings with holders made up for the test.
    bsd = [licenses._BSD_START + ":", licenses._BSD_SOURCE, licenses._BSD_BINARY,
           licenses._BSD_NAMES.replace("the copyright holder", "Example Inc."),
           licenses._BSD_WARRANTY.replace("holders", "owners").upper()]
    rows = [
        ("GPL-2.0", program.format("program", "General Public License ", later.format(2))),
        ("GPL-3.0", program.format("program", "General Public License ", later.format(3))),
        ("GPL-2.0", program.format("program", "General Public License version 2 ", "see COPYING")),
        ("LGPL-2.1", program.format("library", "Lesser General Public License ", later.format(2.1))),
        ("LGPL-3.0", program.format("library", "Lesser General Public License ", later.format(3))),
        ("AGPL-3.0", program.format("program", "Affero General Public License ", later.format(3))),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose "
                "with or without fee is hereby granted, provided that the above copyright notice "
                "and this permission notice appear in all copies."),
        ("CC0-1.0", "To the extent possible under law, Ann Example has waived all copyright and "
                    "related or neighboring rights to This Work."),
        ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-"
                            "NonCommercial-ShareAlike 4.0 International License."),
        ("CC-BY-ND-3.0", "This work is licensed under a Creative Commons Attribution-NoDerivs 3.0 "
                         "Unported License."),
        ("BSD-2-Clause", "\n * ".join(bsd[:3] + bsd[4:])),
        ("BSD-3-Clause", "\n * ".join(bsd)),
        ("BSD-3-Clause", f"{bsd[0]} 1. {bsd[1]} 2. {bsd[2]} 3. {bsd[3]} {bsd[4]}"),
    ]
    texts = [(i, f"Copyright 2020 Ann Example. {text} More words follow the notice.")
             for i, (_, text) in enumerate(rows)]
    found = licenses.scan_licenses(spark.createDataFrame(texts, "id int, text string"), "id",
                                   "text", licenses.notices(spark))
    assert sorted((r.id, r.license) for r in found.collect()) == [
        (i, name) for i, (name, _) in enumerate(rows)]


def test_urls_follow_the_longest_rule_and_else_the_models(spark):
    good = [f"https://docs{i}.example.org/guide/page{i}" for i in range(60)]
    bad = [f"http://win{i}.example.net/casino?bet={i}" for i in range(60)]
    rules = [("allow", "org", "/"), ("block", "example.net", "/casino"),
             ("allow", "win1.example.net", "/casino")]
    new = ["https://docs.other.edu/guide/page", "http://win.other.biz/casino?bet=7"]
    odd = [None, "", "no scheme/casino", "HTTP://DOCS1.Example.ORG", "x://a?b#c"]
    rows = list(enumerate(good + bad + new + odd))
    out = {r.id: r for r in url_filter.judge_urls(
        spark.createDataFrame(rows, "id int, url string"), "url", rules).collect()}
    assert all(out[i].verdict == "allow" and out[i].rule == "org/" for i in range(60))
    assert [out[i].verdict for i in (60, 61, 62)] == ["block", "allow", "block"]
    assert [out[i].verdict for i in (120, 121)] == ["allow", "block"]
    assert [(out[i].host, out[i].path, out[i].rule) for i in range(122, 127)] == [
        ("", "", None)] * 3 + [("docs1.example.org", "", None), ("a", "", None)]


def test_shards_hold_every_row_and_differ_by_one_at_most(spark, docs, texts):
    out = shuffling.write_shuffled(docs, "doc_id", "text", 3, scratch_dir(spark, "shards"))
    rows = out.collect()
    assert {r.doc_id: r.text for r in rows} == texts and len(rows) == len(texts)
    places = defaultdict(list)
    for r in rows:
        places[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in places.values())
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1
    order = [r.doc_id for r in sorted(rows, key=lambda r: (r.slot, r.shard))]
    assert order != sorted(order)


def test_the_seed_fixes_the_order_however_rows_are_partitioned(spark, docs):
    def places(rows, seed):
        out = shuffling.write_shuffled(rows, "doc_id", "text", 3, scratch_dir(spark, "shards"), seed)
        return {r.doc_id: (r.shard, r.slot) for r in out.collect()}

    first = places(docs, 1)
    assert places(docs.repartition(7, "text").orderBy(F.desc("doc_id")), 1) == first
    assert places(docs, 2) != first


def test_archives_give_pages_back_in_capture_order(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_RECORDS", 1)
    monkeypatch.setattr(warc, "RANGE_ENTRIES", 2)
    pages = [(1, "http://b.org/x", "<p>one\r\n\r\nWARC/1.1\r\n</p>"), (2, None, None),
             (3, "http://a.org/y\r\nInjected: no", "<p>one\r\n\r\nWARC/1.1\r\n</p>"),
             (4, "http://b.org/x", "é" * 3000), (5, "http://a.org", "")]
    rows = spark.createDataFrame(pages, "id bigint, url string, html string").withColumn(
        "at", F.timestamp_seconds(100 - F.col("id"))).repartition(3)
    path = scratch_dir(spark, "archives")
    warc.write_archives(rows, path, "id", "url", "html", "at")
    index = warc.merge_runs(warc.capture_runs(spark, path))
    assert index.rdd.getNumPartitions() == 3
    index = index.collect()
    keys = [(r.url_key, r.time, r.record) for r in index]
    assert keys == sorted(keys)
    first = {None: 2, "": 2, pages[0][2]: 1, pages[3][2]: 4}
    for r in index:
        i = int(r.record)
        body = (pages[i - 1][2] or "").encode()
        assert r.payload_bytes == len(body)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert r.refers_to == (None if first[pages[i - 1][2]] == i else str(first[pages[i - 1][2]]))
        assert r.record_type == ("response" if r.refers_to is None else "revisit")


def test_the_loser_tree_merges_any_number_of_runs():
    rng = random.Random(2)
    for k in range(9):
        runs = [sorted(rng.choices(range(50), k=rng.randint(0, 20))) for _ in range(k)]
        assert list(warc.LoserTree(runs)) == sorted(x for r in runs for x in r)


def test_quality_counts_and_verdicts(docs, texts, empty):
    model = tokenizer_file(PIECE_MODEL)
    out = {r.doc_id: r for r in quality.judge_quality(docs, "doc_id", "text", "lang", model).collect()}
    for i, text in texts.items():
        w = WORD.findall(text or "")
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + d for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1
                    for d in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = out[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))
        assert not (r.kept and r.base_failed)
    assert quality.judge_quality(empty, "doc_id", "text", "lang", model).count() == 0


def test_labelled_junk_is_rejected_and_clean_texts_are_kept(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = quality.judge_quality(docs, "doc_id", "text", "lang", tokenizer_file(PIECE_MODEL))
    judged = out.where("not base_failed").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    verdicts = {(r.quality, r.kept) for r in judged.select("quality", "kept").distinct().collect()}
    assert verdicts == {(0, False), (1, True)}


def test_junk_alone_in_its_language_is_rejected(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    docs = spark.read.parquet(f"{folder}/documents.parquet").join(labels, "doc_id", "left")
    alone = (F.col("quality") == 0) | (F.col("doc_id") % 100 == 0)
    docs = docs.withColumn("lang", F.when(alone, F.concat(F.lit("x"), F.col("doc_id"))).otherwise(F.col("lang")))
    out = quality.judge_quality(docs, "doc_id", "text", "lang", tokenizer_file(PIECE_MODEL))
    judged = out.where("not base_failed").join(labels, "doc_id").groupBy("quality", "kept").count()
    found = {(r.quality, r.kept): r["count"] for r in judged.collect()}
    assert (0, True) not in found and (1, False) not in found


def test_the_pipeline_drops_copies_and_keeps_clean_texts(spark):
    import corpus_pipeline
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == docs.columns + ["token_ids"]
    kept = out.count()
    assert 0.5 * docs.count() < kept < docs.count()
    long = out.where(F.size(F.split("text", r"\s+")) > 20)      # not the rests of copied pages
    assert long.select("text").distinct().count() == long.count() > 0


def test_stages_drop_single_rows_when_ids_repeat_or_are_missing(spark):
    import corpus_pipeline
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    leak = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    rng = random.Random(6)
    page, other = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(80))
                   for _ in range(2))

    def left(stage, *rows):
        docs = spark.createDataFrame([(*r, "en") for r in rows],
                                     "doc_id bigint, text string, lang string")
        return sorted(((r.doc_id, r.text) for r in stage(spark, docs, folder).collect()), key=str)

    copies = [(1, page), (1, page), (None, page), (1, other)]
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates):
        assert left(stage, *copies) == sorted([(1, page), (1, other)], key=str)
    assert left(corpus_pipeline.drop_benchmark_leaks, (None, leak), (1, leak), (1, page)) == [
        (1, page)]
    assert left(corpus_pipeline.drop_poor_texts, (None, "too short"), (1, "short"), (1, page)) == [
        (1, page)]
