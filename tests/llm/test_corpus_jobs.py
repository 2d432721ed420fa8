"""Each corpus job over stored tables against a plain Python version of its result.

All texts, URLs and credentials here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from hourwise.llm import jaccard, jobs

WORD = re.compile("[^\x20\x09-\x0D]+")
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
BLANK = "\x20\x09\x0a\x0b\x0c\x0d"
ITEM = "which of these seven rivers flows north through the old town before it meets the cold sea"
NOTICE = ("(c) 2000 Ann Example\nPermission is hereby granted, free of charge, to any person obtaining a copy of\n"
          "this software and associated documentation files (the \"Software\")")
URLS = ["https://Example.com/en/a?b", "http://www.example.com/en/x", "http://a.net/es/1", "x://net/fr/",
        "https://shop.org/de/1#top", "ftp://b.net", "no address", "", None, "http://other.com/en/"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    stock = ["".join(rng.choices("abcdefgéß", k=rng.randint(2, 9))) for _ in range(500)]
    found: list[str | None] = [None, "", " \n", "one", "É\r\n\n", "y" * 30_000, ITEM, NOTICE]
    for n in range(30):
        body = rng.choices(stock, k=rng.randint(20, 200))
        found += [" ".join(body), " ".join(body[:-1] + ["Changed"]),
                  "A line that Many hold\n" + " ".join(body) + "\n a LINE that many hold\t\n#end $"]
        found.append(f"{body[0]} API_key = '{'k9' * (n % 9 + 2)}' {body[1]}; AKIA{'Q7' * (n % 10)} x"
                     f" {'0af3' * (n % 7)} Token:ſecret {' '.join(body[:9] * 3)} {ITEM.upper()}")
    return dict(enumerate(found + found[8:20]))


@pytest.fixture(scope="module")
def pages():
    return {i: (URLS[i % len(URLS)], [None, "", "<p>é</p>", "<b>" * 99, f"<i>{i}</i>"][i % 5]) for i in range(60)}


@pytest.fixture(scope="module")
def folder(spark, texts, pages, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    for name, rows, schema in (
            ("documents", [(i, t, "en" if i % 3 else None) for i, t in texts.items()],
             "doc_id bigint, text string, lang string"),
            ("pages", [(i, *p) for i, p in pages.items()], "page_id bigint, url string, html string"),
            ("benchmark", [(5, ITEM), (6, None)], "item_id bigint, text string")):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


def rows_by_id(job, spark, folder, key="doc_id"):
    rows = job(spark, folder).collect()
    found = {row[key]: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_repeated_lines(spark, folder, texts):
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[line.strip(BLANK).translate(FOLD)].add(i)
    found = rows_by_id(jobs.repeated_lines, spark, folder)
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        lines = (text or "").split("\n")
        keys = [line.strip(BLANK).translate(FOLD) for line in lines]
        kept = [line for line, k in zip(lines, keys) if len(k) < 10 or min(holders[k]) == i]
        assert found[i][1:] == (len(lines), len(lines) - len(kept), sha("\n".join(kept))), i


def test_near_duplicate_groups(spark, folder, texts):
    sets, root = {}, {i: i for i in texts}
    for i, text in texts.items():
        w = words((text or "").translate(FOLD))
        sets[i] = {tuple(w[j:j + 4]) for j in range(max(len(w) - 3, 1))} if w else set()

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in texts:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    found = rows_by_id(jobs.near_duplicate_groups, spark, folder)
    assert {i: tuple(r) for i, r in found.items()} == {i: (i, len(sets[i]), top(i)) for i in texts}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, " \n")]])
def test_texts_without_words_are_near_nothing(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = jaccard.near_duplicates(docs, "doc_id", "text").collect()
    assert sorted(map(tuple, found)) == [(i, 0, i) for i, _ in rows]


def test_an_ngram_that_all_sets_hold_leaves_one_row_a_batch():
    node = np.arange(1000, dtype=np.int64)
    rows = jaccard.local_stars(np.repeat(node, 2), np.column_stack([np.full(1000, 7), node + 9000]).ravel())
    gram, a, b = rows.T
    assert (gram[a == b] == 7).sum() == 1
    assert set(map(tuple, rows[a != b])) == {(i, 0, i) for i in range(1, 1000)}


def test_token_round_trip(spark, folder, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(jobs.tokenizer_file(jobs.WORD_VOCABULARY).decode())
    library.no_padding()
    library.no_truncation()
    found = rows_by_id(jobs.token_round_trip, spark, folder)
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i][1:] == (len(ids), sha(" ".join(map(str, ids))),
                                sha(library.decode(ids, skip_special_tokens=False))), i


def test_model_scores(spark, folder, texts):
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    tokens = {i: [*words((t or "").translate(FOLD)), None] for i, t in texts.items()}
    counts = Counter(w for i in texts if not held[i] for w in tokens[i])
    total = sum(counts.values())
    found = rows_by_id(jobs.model_scores, spark, folder)
    for i in texts:
        row = found[i]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[i])
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held[i], len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_quality_verdicts(spark, folder, texts):
    found = rows_by_id(jobs.quality_verdicts, spark, folder)
    for i, text in texts.items():
        w, lines = words(text), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(tuple(w[j:j + 3]) for j in range(len(w) - 2))
        repeated = {j + k for j in range(len(w) - 2) if windows[tuple(w[j:j + 3])] > 1 for k in range(3)}
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated)), i
        assert row.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (row.base_failed and row.kept)


def test_secret_spans(spark, folder, texts):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.I | re.A)
    found = rows_by_id(jobs.secret_spans, spark, folder)
    for i, text in texts.items():
        spans = [[m.span() for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
                 for pattern, group, least in ((assign, 2, 12), ("AKIA[A-Z0-9]+", 0, 18), ("[0-9a-f]+", 0, 16))]
        basic = [f"{('assign', 'access', 'hex')[kind]}:{a}:{b}" for a, kind, b in sorted(
            (a, kind, b) for kind, places in enumerate(spans) for a, b in places)]
        assert found[i][1:5] == (*map(len, spans), sha(",".join(basic))), i
        assert set(basic) <= set(found[i].spans.split(","))
    assert any(row.n_access for row in found.values())


def test_shuffled_shards(spark, folder, texts):
    found = rows_by_id(jobs.shuffled_shards, spark, folder)
    assert {i: (r.size, r.text_crc32) for i, r in found.items()} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    slots = defaultdict(list)
    for row in found.values():
        slots[row.shard].append(row.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_archive_round_trip(spark, folder, pages):
    found = rows_by_id(jobs.archive_round_trip, spark, folder, "page_id")
    first = {}
    for i, (_, html) in pages.items():
        first.setdefault(html or "", i)
    for i, (_, html) in pages.items():
        content, origin = (html or "").encode(), first[html or ""]
        assert found[i][:5] == (i, len(content), base64.b32encode(hashlib.sha1(content).digest()).decode(),
                                "response" if origin == i else "revisit", None if origin == i else origin)


def test_url_verdicts(spark, folder, pages):
    found = rows_by_id(jobs.url_verdicts, spark, folder, "page_id")
    for i, (url, _) in pages.items():
        _, has, rest = (url or "").partition("://")
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest if has else "", re.S).groups()
        host = host.translate(FOLD)
        fits = [(len(h) + len(p), f"{h}{p}", verdict) for verdict, h, p in jobs.URL_RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, None))
        row = found[i]
        assert (row.host, row.path, row.rule) == (host, path, rule), url
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_benchmark_leaks_and_licences(spark, folder, texts):
    leaks = {row.doc_id for row in jobs.benchmark_leaks(spark, folder).collect()}
    assert leaks == {i for i, t in texts.items() if ITEM in (t or "").lower()}
    assert {row.doc_id for row in jobs.license_scan(spark, folder).collect()} == {
        i for i, t in texts.items() if t == NOTICE}
