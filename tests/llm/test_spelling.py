"""Spelling variants against comparing all pairs of small made-up vocabularies."""

import random
from collections import Counter

from spendlab.llm import spelling


def one_change(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]


def expected_rows(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, rows = {}, {}
    for word, n in words.items():
        near = sorted((-m, other) for other, m in words.items() if one_change(word, other))
        good = near and -near[0][0] >= 2 * n
        forms[word] = near[0][1] if good else None
        rows[word] = [n, len(near), -near[0][0] if good else None]
    for word in rows:
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (forms[word], root, *rows[word])
    return rows


def most_affected(grams):
    """The greatest number of these grams that one inserted, deleted or replaced letter can change: all over one place."""
    return max((sum(at <= place < at + len(gram) for at, gram in grams) for place, _ in grams), default=0)


def list_sizes(grams, frequent):
    return sum(frequent.get(gram, 0) for _, gram in grams)


def found_rows(frame):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in frame.collect()}


def test_all_near_words_are_found(spark, monkeypatch):
    rng = random.Random(41)
    counts = Counter()
    for _ in range(1500):
        word = "".join(rng.choices("abé", k=rng.randrange(4, 10)))
        counts[word] += int(2 ** rng.uniform(1, 12))
    for stem in ("running", "running", "colour", "aaaaa"):
        for i in range(len(stem)):
            counts[stem[:i] + stem[i + 1 :]] += 9 + i
            counts[stem[:i] + rng.choice("xyz") + stem[i:]] += 4
        counts[stem] += 1000
    table = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long")
    expected = expected_rows(counts)
    assert sum(form is not None for form, *_ in expected.values()) > 100
    assert found_rows(spelling.group_spellings(table)) == expected
    # Nothing is frequent, so all grams are short; then nearly everything is.
    for least in (10**6, 0):
        monkeypatch.setattr(spelling, "LEAST_FREQUENT", least)
        assert found_rows(spelling.group_spellings(table)) == expected


def test_one_change_spares_an_asking_gram():
    rng = random.Random(42)
    for _ in range(3000):
        word = "".join(rng.choices("ab", k=rng.randrange(5, 12)))
        frequent = {g: rng.randrange(1, 99) for n in (2, 3, 4) for g in ("".join(rng.choices("^ab$", k=n)) for _ in range(20))}
        grams = spelling.variable_grams(word, frequent)
        asking = spelling.asking_grams(grams, frequent)
        assert set(asking) <= set(grams)
        assert most_affected(asking) < len(asking)
        apart = [(a, b) for a in grams for b in grams if a[0] + len(a[1]) <= b[0]]
        assert list_sizes(asking, frequent) == min(list_sizes(pair, frequent) for pair in apart)


def test_chains_lead_to_their_last_form(spark):
    # Each made-up word is one letter from the next, and half as frequent.
    chain = ["a" * i + "b" * (12 - i) for i in range(13)]
    table = spark.createDataFrame([(w, 3 * 2**i) for i, w in enumerate(chain)], "word string, n long")
    found = found_rows(spelling.group_spellings(table))
    assert {root for _, root, *_ in found.values()} == {chain[-1]}
    assert found == expected_rows({w: 3 * 2**i for i, w in enumerate(chain)})
    assert spelling.group_spellings(table.limit(0)).count() == 0


def test_words_are_counted(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_MOST_COUNTED", 2)
    texts = ["Été ÉTÉ été, don't x2y", None, "", "漢字 Straße straßé", "word " * 30_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    found = dict(spelling.count_words(docs).collect())
    assert found == {"Été": 1, "ÉtÉ": 1, "été": 1, "don": 1, "t": 1, "x": 1, "y": 1, "straße": 2, "word": 30_000}
