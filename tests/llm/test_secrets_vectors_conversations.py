"""Secret scan, whitening and conversation trie against plain Python versions of their rules.

Every text, credential and chat turn here is made up for the tests.
"""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from hourwise.llm import conversation_trie, secret_scan, whitening

PIECES = ["password", "PassWd", "secret", "token", " ", "=", ":", '"', "'", "api_key", "apikey",
          "AKIA", "ABCDEFGHIJKLMNOP", "deadbeefdeadbeef", "0123456789abcdef0", "é", "\U0001F600",
          "\n", "abcDEF123/+=", "ghp_" + "a1B2" * 9, "-----BEGIN RSA PRIVATE KEY-----",
          "http://bob:hunter2@host", "glpat-" + "z" * 20, "K"]


def plain_secrets(text):
    found = []
    for rank, rule in enumerate(secret_scan.RULES):
        for match in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(match[rule.group]) >= rule.least:
                found.append((match.start(), rank, match.end(), rule.kind))
    return sorted(found)


def test_secret_scan_finds_what_the_expressions_match(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 25))) for _ in range(400)]
    # A match that is too short uses up the words in it, and long texts hold many matches.
    texts += [None, "", "token=secret:abcdefghijklmnop", "secret=abcdefghijklmnop " * 600] + texts[:3]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string").selectExpr(
        "id", "text", "id as row", "id as doc", "'x' as secrets", "id as rules")
    found = secret_scan.scan_secrets(docs, "text")
    assert sorted(found.columns) == sorted(docs.columns)
    rows = found.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [tuple(s) for s in row.secrets] == plain_secrets(texts[row.id]) and row.doc == row.id
    assert secret_scan.scan_secrets(docs.limit(0), "text").count() == 0


@pytest.mark.parametrize("pattern,query", [
    (r"ab(cd|ef)+gh", [{"fgh"}, {"dgh"}]), (r"[0-9a-f]{16,}", []), (r"(?i)TOKEN\s*=", [{"tok", "ken"}]),
    (r"(key|id)=x", [{"key", "y=x"}, {"id=", "d=x"}]), (r"colou?r", [{"col", "lor"}, {"col", "our"}]),
    (r"x*secret.{3}", [{"sec", "ret"}]), (r"ab[0-9]?cd", []), (r"key([0-9]x)?end", [{"key", "end"}])])
def test_trigram_queries(pattern, query):
    found = secret_scan.trigram_query(pattern)
    if pattern.startswith("ab"):
        # What repeats is not spelled out, but nothing may be demanded that a match can lack.
        assert all(t in "abcdgh abefgh abcdefgh" for ways in found for t in ways)
    else:
        assert sorted(map(sorted, found)) == sorted(map(sorted, query))


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) + 1000
    vectors[:, 4] = vectors[:, 3]                       # one direction without variance
    vectors[150:250] = vectors[0]                       # a common vector
    rows = [(n if n else None, -n * 2 ** 40, v.tolist()) for n, v in enumerate(vectors)]
    odd = [(1, 0, None), (2, 0, [1.0] * 4 + [None]), (3, 0, [float("nan")] * 5), (4, 0, [1.0] * 4),
           (5, 0, [float("-inf")] * 5)]
    table = spark.createDataFrame(rows + odd, "id bigint, far bigint, vector array<double>").repartition(3)
    found = whitening.whiten(table, "vector", ["id", "far"], 8).collect()
    centred = vectors - vectors.mean(axis=0)
    variance, axes = np.linalg.eigh(centred.T @ centred / len(vectors))
    want = centred @ axes[:, :0:-1] / np.sqrt(variance[:0:-1])
    assert len(found) == 300 and {row.n for row in found} == {300}
    order = [0 if row.id is None else row.id for row in found]
    assert sorted(order) == list(range(300)) and all(row.far == -n * 2 ** 40 for n, row in zip(order, found))
    got = np.array([row.whitened for row in found])
    assert np.allclose(np.abs(got), np.abs(want[order]), atol=1e-6)
    assert np.allclose(found[0].explained, variance[:0:-1] / variance.sum())
    assert found[0].identity_error < 1e-6
    for nothing in (table.limit(0), table.where("id between 160 and 170")):
        assert whitening.whiten(nothing, "vector", ["id", "far"], 8).count() == 0


def plain_trie(conversations):
    members, kids = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            kids[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        leaves[node] = sum(leaves[k] for k in kids[node]) or 1
        saved[node] = sum(saved[k] for k in kids[node]) + own
    return sorted((len(n), min(m), min(members[n[:-1]]) if n else -1, len(m), len(kids[n]), leaves[n],
                   saved[n]) for n, m in members.items())


@pytest.mark.parametrize("container", [3, 1000])
def test_trie_equals_a_plain_one_however_often_containers_burst(spark, container):
    rng = random.Random(8)
    start = [("system", "be brief"), ("user", "hello"), ("bot", "é\U0001F600")]
    conversations = {n: (start if n % 3 else []) + [
        (rng.choice(["user", "bot"]), rng.choice(["", "yes", "no"])) for _ in range(rng.randint(0, 4))]
        for n in range(90)}
    rows = [(conv, turn, *pair) for conv, turns in conversations.items() for turn, pair in enumerate(turns)]
    rows = [(c, t if t else None, r, x or None) for c, t, r, x in rows]          # null turn first, null text
    rows += [(conv, None, None, None) for conv in conversations] + [(None, 1, "user", "lost")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    nodes = conversation_trie.build_trie(conversation_trie.conversation_paths(table), container)
    got = sorted((r.depth, r.conv_id, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs,
                  r.n_children, r.n_leaves, r.saved_chars) for r in nodes.collect())
    assert got == plain_trie(conversations)
    nothing = conversation_trie.conversation_paths(table.limit(0))
    assert conversation_trie.build_trie(nothing).count() == 0


def test_pipeline_stages_keep_columns_of_any_name(spark):
    import os

    import corpus_pipeline
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    text = " ".join("".join(random.Random(n).choices("abcdefgh", k=6)) for n in range(80))
    docs = spark.createDataFrame([(1, text, "en", 7, 8, 9, "d")], "doc_id bigint, text string, lang string, "
                                 "row int, n_lines int, n_dropped int, doc string")
    for _, stage in corpus_pipeline.STAGES[1:4]:
        assert [tuple(r) for r in stage(spark, docs, folder).select(docs.columns).collect()] == [
            tuple(docs.first())]
