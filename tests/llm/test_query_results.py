"""The jobs' result columns on small made-up tables, worked out in plain Python."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from spendlab.llm import queries, secret_scan


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(51)
    words = [f"w{i}" for i in range(40)]
    out = {i: " ".join(rng.choices(words, k=rng.randrange(60))) for i in range(60)}
    # Made-up credentials.
    out |= {60: 'API_KEY = "abcd1234" token:short AKIAABCDEFGH1234567', 61: "é secret=longenough1 " + "0a" * 20, 62: None, 63: ""}
    return out


@pytest.fixture(scope="module")
def items(texts):
    passage = texts[max(range(60), key=lambda i: len(texts[i] or ""))].split()
    return {"b": " ".join(passage[5:18]), "a": "W1, w2!", "c": "never seen words " * 5, "e": "...", "d": None}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts, items):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([*items.items(), (None, "w3")], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_benchmark_passages(spark, folder, texts, items):
    def words(text):
        return re.findall("[^\x00-/:-`{-\x7f]+", "".join(c.lower() if c.isascii() else c for c in text or ""))

    for row in queries.benchmark_passages(spark, folder).collect():
        own, hit, found = words(texts[row.doc_id]), set(), set()
        # The item without an id is found, but not listed.
        for item, text in [*items.items(), (None, "w3")]:
            wanted = words(text)
            size = min(10, len(wanted))
            windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if wanted else set()
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found.add(item)
        found -= {None}
        assert list(row)[1:] == [len(own), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit)]


def test_document_secrets(spark, folder, texts):
    for row in queries.document_secrets(spark, folder).collect():
        text, base, every = texts[row.doc_id] or "", [], []
        for i, rule in enumerate(secret_scan.BASE_RULES + secret_scan.MORE_RULES):
            for m in re.finditer(rule.pattern, text, re.A):
                if len(m[rule.group]) >= rule.least:
                    every.append((m.start(), i, f"{rule.kind}:{m.start()}:{m.end()}"))
        base = [s for s in sorted(every) if s[1] < 3]
        counts = [sum(s[1] == i for s in base) for i in range(3)]
        assert list(row)[1:] == [*counts, sha256(",".join(s[2] for s in base)), ",".join(s[2] for s in sorted(every))]


def test_document_tokens(spark, folder, texts):
    for row in queries.document_tokens(spark, folder).collect():
        assert row.n_bytes == len((texts[row.doc_id] or "").encode())
        assert row.over_limit == (row.n_tokens > 1024)


def test_archived_pages(spark, tmp_path):
    rng = random.Random(52)
    long_pages = ["x" * 1000, "é" * 500, "y" * 999, "z" * 3000]
    pages = {i: rng.choice([*long_pages, "short", "", None]) for i in rng.sample(range(-50, 500), 200)}
    rows = [(i, f"http://a.example/{i}", html) for i, html in pages.items()]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    last = defaultdict(lambda: -(10**9))
    for i, page in pages.items():
        last[page] = max(last[page], i)
    found = queries.archived_pages(spark, str(tmp_path)).collect()
    assert len(found) == len(pages)
    for row in found:
        page = pages[row.page_id]
        payload = (page or "").encode()
        revisit = len(payload) >= 1000 and last[page] != row.page_id
        expected = [len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", last[page] if revisit else None]
        assert list(row)[1:] == expected
