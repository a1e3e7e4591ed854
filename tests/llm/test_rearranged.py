"""Fill-in-the-middle texts on small made-up documents."""

import hashlib
import random
import re

from spendlab.llm import fill_in_middle as fim
from spendlab.llm import queries
from spendlab.llm.piece_table import PieceTable

TOKEN = re.compile("[A-Za-z]+|[^A-Za-z]", re.S)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_version(doc_id, text):
    """(n, form, prefix length, middle length, output), written from whole strings."""
    tokens = TOKEN.findall(text)
    name = sha256(f"1:{doc_id}")
    h1, h2, h3, h4 = (int(name[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(s in text for s in fim.SENTINELS) or h3 % 100 >= 90:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if h4 % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts():
    rng = random.Random(21)
    parts = ["Word", "x", " ", "\n", "é", "漢", "🙂", "<", ">", "<P", "S>", "0", "-"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(600)]
    return [*texts, None, "", "a<M>b", "z" * 100_000, "é " * 50_000]


def test_texts_are_rearranged_and_restored(spark, tmp_path):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    forms = set()
    for row in queries.middles_filled_in(spark, str(tmp_path)).collect():
        text = texts[row.doc_id] or ""
        *expected, output = plain_version(row.doc_id, text)
        assert list(row)[1:] == [*expected, sha256(output), sha256(text)]
        forms.add(row.form)
    assert forms == {"plain", "psm", "spm"}
    written = {r.doc_id: r.text for r in fim.fill_in_middle(docs).collect()}
    assert written == {i: plain_version(i, t or "")[-1] for i, t in enumerate(texts)}


def test_other_columns_stay(spark):
    rows = [(None, "one two", "a", 1), (None, "one two", "a", 1), (3, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, fim int")
    written = fim.fill_in_middle(docs, plain_percent=0)
    assert written.columns == [*docs.columns, "_fim"]
    back = fim.restore(written, written["_fim.form"]).drop("_fim")
    assert sorted(map(tuple, back.collect()), key=str) == sorted([*rows[:2], (3, "", None, None)], key=str)
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_pieces_are_cut_and_put_back():
    table = PieceTable(b"abcdef", b"|")
    table.cut(4)
    table.cut(0)
    table.add(1)
    assert table.pieces == [(0, 0, 0), (0, 0, 4), (0, 4, 6), (1, 0, 1)]
    table.arrange((2, 3, 1, 0))
    assert table.text() == b"ef|abcd"
    assert table.sha256() == sha256("ef|abcd")
    table.undo((2, 3, 1, 0))
    assert table.text() == b"abcdef|"
