"""Exact copies on small made-up documents."""

import hashlib
import random
import re
from collections import Counter

from spendlab.llm import exact_copies, queries
from spendlab.llm.radix_trie import RadixTrie, common_length


def normal(text):
    return re.sub("[ \t-\r]+", " ", text or "")


def test_trie_counts_strings_and_passes_on_subtrees():
    rng = random.Random(31)
    for leave in (None, 0, 20):
        trie, wanted, out = RadixTrie(), {}, []
        for _ in range(2000):
            text = bytes(rng.choices(b"abc", k=rng.randrange(7)))
            owner = rng.choice([None, *range(50)])
            trie.insert(text, owner)
            wanted.setdefault(text, []).append(owner)
            if leave is not None and trie.held > 60:
                out += trie.take(leave)
                assert trie.held <= leave
        out += trie.take()
        assert trie.held == 0
        found = {}
        for text, owner, ties, n in out:
            found.setdefault(text, []).append((owner, ties, n))
        assert found.keys() == wanted.keys()
        for text, owners in wanted.items():
            known = [o for o in owners if o is not None]
            least = min(known, default=None)
            assert sum(n for *_, n in found[text]) == len(owners)
            assert min((o for o, *_ in found[text] if o is not None), default=None) == least
            assert sum(t for o, t, _ in found[text] if o == least) == owners.count(least)
    assert common_length(b"abcd", b"xxabce", 2) == 3
    assert common_length(b"abcd", b"ab", 0) == 2


def test_copies_are_found(spark, tmp_path):
    rng = random.Random(32)
    parts = ["a", "b", " ", "\n", "\t ", "\x0b", "\xa0", "é", "long " * 30]
    texts = ["".join(rng.choices(parts, k=rng.randrange(5))) for _ in range(900)] + [None, "", " ", "copy  of many"]
    texts += ["copy\nof many"] * 600 + ["x" * 200_000, "x" * 200_000]
    ids = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    groups = {}
    for i, text in zip(ids, texts):
        groups.setdefault(normal(text), []).append(i)
    expected = {
        (i, min(own), len(own), i == min(own), hashlib.sha256(text.encode()).hexdigest())
        for text, own in groups.items()
        for i in own
    }
    rows = queries.exact_duplicates(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    assert {tuple(r) for r in rows} == expected
    # With hardly any memory, all subtrees are passed on all the time.
    small = exact_copies.find_copies(docs, trie_bytes=50).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert {tuple(r) for r in small} == {row[:4] for row in expected}


def test_one_row_stays_where_ids_do_not_tell(spark):
    rows = [(None, "a b", 1), (None, "a  b", 2), (7, "c", 3), (7, "c", 3), (9, "c", 4), (None, "c", 5), (7, "d", 6), (None, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, kept int")
    found = exact_copies.find_copies(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == {
        (None, None, 2): 2, (7, 7, 4): 2, (9, 7, 4): 1, (None, 7, 4): 1, (7, 7, 1): 1, (None, None, 1): 1
    }
    assert Counter((r.doc_id, r.group_size) for r in found if r.kept) == {(None, 2): 1, (7, 4): 1, (7, 1): 1, (None, 1): 1}
    assert exact_copies.find_copies(docs.limit(0)).count() == 0
    names = docs.select(docs.doc_id.cast("string").alias("name"), "text")
    assert exact_copies.find_copies(names, id_col="name").where("kept").count() == 4
