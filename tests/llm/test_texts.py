"""Decontamination, toxicity, token counts, page text and secrets on small made-up inputs."""

import os
import random
import re

import numpy as np
from tokenizers import Tokenizer

from spendlab.llm import decontaminate, page_text, secret_scan, token_counts, toxicity
from spendlab.llm.html_lines import common_positions
from spendlab.llm.suffix_automaton import SuffixAutomaton
from spendlab.llm.trigrams import trigram_query

DOCS = "doc_id long, text string, spans int, items int, severity string"


def test_automaton_finds_every_window():
    rng = random.Random(4)
    for _ in range(300):
        items = [(i, [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(9))]) for i in range(4)]
        words = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(30)]
        hit, found = set(), set()
        for item, own in items:
            size = min(4, len(own))
            for w in range(len(own) - size + 1) if own else ():
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == own[w : w + size]:
                        hit |= set(range(at, at + size))
                        found.add(item)
        spans, seen = SuffixAutomaton(items, 4).occurrences(words)
        assert {i for s, e in spans for i in range(s, e)} == hit
        assert sum(e - s for s, e in spans) == len(hit)
        assert seen == found


def test_passages_are_cut_out(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 12)  # several blocks
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    items = spark.createDataFrame([(1, item), (2, "short one"), (3, None), (4, ""), (5, item + " lambda")], "item_id long, text string")
    clean = " ".join(f"clean{i}" for i in range(30))
    texts = [f"{clean}, (Alpha-beta gamma delta epsilon zeta eta theta iota KAPPA!) end", clean, item, None, "", "a short, one " + clean]
    docs = spark.createDataFrame([(i, t, 1, 2, "x") for i, t in enumerate(texts)], DOCS)
    kept = decontaminate.remove_passages(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {0: f"{clean}, (!) end", 1: clean, 3: None, 4: "", 5: f"a  {clean}"}
    marked, _, _, names = decontaminate.mark_passages(docs, items)
    found = {r.doc_id: sorted(r[names]) for r in marked.collect()}
    assert found == {0: [1, 5], 1: [], 2: [1, 5], 3: [], 4: [], 5: [2]}
    assert decontaminate.remove_passages(docs, items.limit(0)).count() == len(texts)
    assert decontaminate.remove_passages(docs.limit(0), items).count() == 0


def test_blocks_share_one_pass_over_the_documents(spark, monkeypatch):
    rng = random.Random(8)
    items = [(i, " ".join(rng.choices("abcd", k=rng.randrange(1, 14)))) for i in range(40)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices("abcde", k=60)), 1, 2, "x") for i in range(50)], DOCS).repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def marked():
        frame, n_words, spans, names = decontaminate.mark_passages(docs, benchmark, window=5)
        assert frame._jdf.queryExecution().toString().count("MapInArrow") == single
        return sorted((r.doc_id, r[n_words], r[spans], sorted(r[names])) for r in frame.collect())

    single = decontaminate.mark_passages(docs, benchmark.limit(1))[0]._jdf.queryExecution().toString().count("MapInArrow")
    whole = marked()
    assert any(spans for _, _, spans, _ in whole)
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 30)
    monkeypatch.setattr(decontaminate, "GROUP_BYTES", 2_000)
    assert marked() == whole


def test_ordinal_fit_orders_grades():
    rng = np.random.default_rng(3)
    grades = rng.integers(0, 4, 600)
    features = [(i, j) for i, g in enumerate(grades) for j in range(6) if rng.random() < (0.1 + 0.28 * g if j < 3 else 0.5)]
    rows, columns = map(np.array, zip(*features, strict=True))
    weights, thresholds = toxicity.fit_ordinal(rows, columns, grades, 6)
    assert (np.diff(thresholds) >= 0).all()
    assert weights[:3].min() > 3 * np.abs(weights[3:]).max()


def test_severity_of_unseen_documents(spark):
    # Made-up words stand for insults here; "grumb" begins several of them.
    rng = random.Random(6)
    plain = [f"w{i}" for i in range(80)]
    bad = ["grumbol", "grumbat", "grumbix", "snarfle"]
    rows, labels = [], []
    for i in range(600):
        words = rng.choices(plain, k=40)
        if i % 3 == 0:
            words[rng.randrange(40)] = rng.choice(bad).upper() + "!"
        rows.append((i, " ".join(words), 1, 2, "x"))
        labels.append((i, int(i % 3 == 0)) if i < 400 else (i, None))
    rows += [(600, None, 1, 2, "x"), (601, "", 1, 2, "x"), (602, "w1 grumbzzz w2", 1, 2, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    graded = spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = toxicity.with_severity(docs, toxicity.train(docs, graded))
    name = scored.columns[-1]
    assert name == "_severity"
    toxic = {r.doc_id for r in scored.collect() if r[name] >= 0.5}
    assert toxic == {i for i in range(600) if i % 3 == 0} | {602}
    nothing = toxicity.train(docs, graded.where("toxic = 0"))
    assert {r[name] for r in toxicity.with_severity(docs, nothing).collect()} == {0.0}
    assert toxicity.with_severity(docs.limit(0), nothing).count() == 0


def test_sample_size_leaves_the_cut_off(spark):
    # "grumbol" is made up. All of the few toxic documents have it, but so do three times as many clean ones.
    rng = random.Random(11)
    rows, labels = [], []
    for i in range(2200):
        toxic = i % 11 == 0
        words = rng.choices([f"w{j}" for j in range(9)], k=4)
        rows.append((i, " ".join([*words, "grumbol"] if toxic or i % 11 < 4 else words), 1, 2, "x"))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, DOCS)
    graded = spark.createDataFrame(labels, "doc_id long, toxic int")
    for most in (5000, 200):
        scored = toxicity.with_severity(docs, toxicity.train(docs, graded, sample_per_grade=most))
        severities = [r[scored.columns[-1]] for r in scored.collect()]
        assert abs(np.mean(severities) - 1 / 11) < 0.02


def test_token_counts_equal_the_library(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["It's 12  o'clock\n\n  now", None, "", "  ", "é漢字 🙂 x", "a<|endoftext|>b", "z" * 5000, "tab\tand gap \x1c ok "]
    docs = spark.createDataFrame([(i, t, 1, 2, "x") for i, t in enumerate(texts)], DOCS)
    for row in token_counts.count_tokens(docs, cached=3).collect():
        text = texts[row.doc_id] or ""
        assert row.n_tokens == len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert row.n_bytes == len(text.encode())


def test_common_positions_are_longest():
    rng = random.Random(7)
    for _ in range(500):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(10))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = common_positions(a, b)
        rest = iter(b)
        assert found == sorted(set(found))
        assert all(a[i] in rest for i in found)
        assert len(found) == best[-1][-1]


def test_template_lines_go_and_articles_stay(spark):
    def site(i):
        return (
            f"<html><head><title>t</title></head><body><div>Home News</div><div class='cookie-notice'>We use cookies</div>"
            f"<div><h1>Head {i}</h1><p>One &amp;&nbsp;two<br>{i}<p>Three {i}</div><div>All rights reserved</div>"
            f"<div id=comments><p>Nice {i}</div><script>if (a < b) x('</p>')</script></body>"
        )

    article = "<nav>Menu</nav><article><header><h1>Same</h1></header><p>Body<div class=ad>Buy</div></article><footer>(c)</footer>"
    rows = [(i, f"http://a.example/x/{i}", site(i)) for i in range(3)]
    rows += [(10, "http://b.example/1", article), (11, "http://b.example/2", article), (12, None, None), (13, "http://[bad", "<p>only"), (13, "http://[bad", "<p>only")]
    copies = ["http://c.example/a", "https://www.C.example:80/a?x=1", "http://me@c.example/b"]
    rows += [(20 + i, url, site(7)) for i, url in enumerate(copies)] + [(23, "http://c.example/c", site(8))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert found[1] == "Head 1\n\nOne & two 1\n\nThree 1"
    assert found[10] == found[11] == "Same\n\nBody"
    assert found[12] == ""
    assert found[20] == found[21] == found[22] == "Head 7\n\nOne & two 7\n\nThree 7"
    assert page_text.extract_text(pages).count() == len(rows)
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_repeated_boxes_inside_articles_go(spark):
    rng = random.Random(5)

    def words(n):
        return " ".join(rng.choices([f"w{i}" for i in range(500)], k=n))

    passage, follow, quoted = words(30), "Follow us", words(12)
    own = [[words(60), words(40), words(9)] for _ in range(4)]

    def page(i):
        text, more, boxed = own[i]
        return (
            f"<div class=q1>Home</div><article><h1>Summary</h1><p>{text}<div class=x7><p>{follow}</p><ul class=z><li>A<li>B</ul></div>"
            f"<p>{passage}</p><div class='post-body'><p>{quoted}</p></div><div class=x9><p>{follow}</p><p>{boxed}</p></div>{more}</article>"
        )

    only = f"<article><div class=x7>{follow}</div></article>"
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(4)]
    rows += [(10, "http://b.example/1", only), (11, "http://b.example/2", only + "<p>"), (12, "http://b.example/3", f"{only[:-10]}<p>{own[0][0]}</article>")]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = {r.page_id: r.text.split("\n\n") for r in found.collect()}
    for i, (text, more, boxed) in enumerate(own):
        # The heading, the shared passage and the named part stay, and so does a box with a line of its own.
        assert texts[i] == ["Summary", text, passage, quoted, follow, boxed, more]
    assert texts[10] == texts[11] == [follow]


def test_near_copies_keep_their_article(spark):
    rng = random.Random(12)
    stories = [[" ".join(rng.choices([f"w{i}" for i in range(300)], k=40)) for _ in range(4)] for _ in range(3)]

    def page(story, day):
        lines = ["Home News", f"Printed on day {day}", *stories[story][:3], f"{stories[story][3]} ref{day}", "All rights reserved"]
        return "".join(f"<p>{x}</p>" for x in lines)

    urls = [("a.example/a", 0), ("a.example/b", 1), ("a.example/c", 1), ("a.example/d", 1), ("a.example/e", 1), ("a.example/f", 2), ("b.example/a", 0), ("b.example/b", 0)]
    rows = [(i, f"http://{url}", page(story, i)) for i, (url, story) in enumerate(urls)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(rows)
    for row in found:
        story = stories[urls[row.page_id][1]]
        own = [f"Printed on day {row.page_id}", *story[:3], f"{story[3]} ref{row.page_id}"]
        # The second site has no other article that would show its template.
        assert row.text.split("\n\n") == (own if row.page_id < 6 else ["Home News", *own, "All rights reserved"])


def test_trigrams_are_mandatory():
    assert trigram_query(r"[0-9a-f]{32,}") == frozenset()
    assert trigram_query(r"(foo|bar)_?[xy]") == frozenset({frozenset({frozenset({"foo", "oox"}), frozenset({"foo", "ooy"}), frozenset({"foo", "oo_", "o_x"}), frozenset({"foo", "oo_", "o_y"}), frozenset({"bar", "arx"}), frozenset({"bar", "ary"}), frozenset({"bar", "ar_", "r_x"}), frozenset({"bar", "ar_", "r_y"})})})


def test_secrets_match_plain_patterns(spark):
    # Random strings that look like credentials, made up for this test.
    rng = random.Random(8)
    parts = ["password", "PassWd", "Secret", "token", "api_key", "APIKEY", "=", ":", " ", '"', "'", "abcdefgh", "x", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "é", "𝒳", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)] + [None, "", "ghp_" + "a1B2" * 9]
    docs = spark.createDataFrame([(i, t, 1, 2, "x") for i, t in enumerate(texts)], DOCS)
    for row in secret_scan.find_secrets(docs).collect():
        text, expected = texts[row.doc_id] or "", []
        for i, rule in enumerate(secret_scan.BASE_RULES + secret_scan.MORE_RULES):
            expected += [(*m.span()[:1], i, m.end()) for m in re.finditer(rule.pattern, text, re.A) if len(m[rule.group]) >= rule.least]
        assert [tuple(s) for s in row.spans] == sorted(expected)
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0
