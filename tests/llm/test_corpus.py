"""Sharding, mixing, archives and the corpus pipeline."""

import os
import random
import re
import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spendlab.llm import mixing, sharding, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, shard string, digest string, size int"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, None, "clash", "clash", 1) for i, t, s in rows], DOCS)


def smallest_capacity(sizes, shards):
    low, high = max(sizes) - 1, sum(sizes)
    while high - low > 1:
        capacity, used, count = (low + high) // 2, 0, 1
        for size in sizes:
            if used + size > capacity:
                used, count = 0, count + 1
            used += size
        low, high = (low, capacity) if count <= shards else (capacity, high)
    return high


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_largest_shard_is_as_small_as_possible(spark, shards):
    rng = random.Random(shards)
    texts = ["x" * int(rng.paretovariate(0.8) * 5 % 900) for _ in range(150)]
    rows = [(i, rng.choice([*texts[:20], None]) if i % 2 else texts[i % 150] + "é", "s") for i in range(400)]
    placed = sharding.place_documents(documents(spark, rows), shards=shards).collect()
    sizes, first, where, slots, filled = Counter(), {}, defaultdict(set), defaultdict(list), Counter()
    for i, text, _ in rows:
        first.setdefault(text, i)
        sizes[first[text]] += len((text or "").encode()) + 1
    text_of = {i: t for i, t, _ in rows}
    for row in placed:
        where[text_of[row.doc_id]].add(row.shard)
        slots[row.shard].append(row.slot)
        filled[row.shard] += row["size"]
    assert len(placed) == len(rows)
    assert all(len(x) == 1 for x in where.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(filled.values()) == smallest_capacity([sizes[i] for i in sorted(sizes)], shards)


@pytest.mark.parametrize(
    "sizes", [[10, 10, 10], [7], [100, *[5] * 40], [*[5] * 20, 100, *[5] * 20], [*[3, 8] * 9, 50], [400, 1, 1, 1]]
)
def test_few_or_large_texts_are_cut_evenly(spark, sizes):
    rows = [(i, chr(97 + i % 26) * (size - 1 - i // 26) + "-" * (i // 26), "s") for i, size in enumerate(sizes)]
    filled, slots = Counter(), defaultdict(list)
    for row in sharding.place_documents(documents(spark, rows), shards=8).collect():
        filled[row.shard] += row["size"]
        slots[row.shard].append(row.slot)
    assert sum(filled.values()) == sum(sizes)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(filled.values()) == smallest_capacity(sizes, 8)


def test_sharded_documents_keep_their_columns(spark):
    docs = documents(spark, [(1, "a", "s"), (1, "a", "s"), (1, "b", None), (None, None, "s"), (4, "", "s")])
    out = sharding.shard_documents(docs, shards=2, name="part")
    assert out.columns == [*docs.columns, "part"]
    assert out.count() == 5
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(9)
    names = ["a", "B", "c", "é", None]
    rows = [(i, " ".join("w" * rng.randrange(1, 30)), names[min(4, int(rng.expovariate(0.9)))]) for i in range(500)]
    rows += [(500, None, "empty"), (501, "", "a")]
    docs = documents(spark, rows)
    mixed = mixing.mix_sources(docs).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    total, taken, target = Counter(), Counter(), {}
    for i, _, source in rows:
        total[source] += sizes[i]
    for row in mixed:
        source = row.doc.source
        assert row["size"] == sizes[row.doc.doc_id]
        assert row.source_size == total[source]
        assert row.copies <= 2
        taken[source] += row["size"] * row.copies
        target[source] = row.target
    order = sorted(total, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    expected, open_sources, left = {}, set(order), 1.5 * sum(total.values())
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * level >= 2 * total[s]}
        expected |= {s: 2 * total[s] if s in full else weight[s] * level for s in (full or open_sources)}
        open_sources -= full or open_sources
        left = 1.5 * sum(total.values()) - sum(expected.values())
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= 15 for s in order)
    assert sorted(map(str, mixing.mix_sources(docs.repartition(7)).collect())) == sorted(map(str, mixed))
    repeated = Counter(r.doc_id for r in mixing.repeat_documents(mixing.mix_sources(docs)).collect())
    assert repeated == Counter({r.doc.doc_id: r.copies for r in mixed if r.copies})
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_archive_gives_records_back(spark, tmp_path):
    big = "é" * 600
    rows = [(1, "http://a/1", big), (7, "http://a/7\r\nX: y", big), (3, None, big), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (None, "u", big)]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, digest int")
    records = warc.warc_records(pages, "2024-01-01T00:00:00Z")
    warc.write_archive(records, str(tmp_path / "a"))
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == 3
    back = warc.read_archive(spark, str(tmp_path / "a"))
    assert sorted(map(tuple, back.collect())) == sorted((r.header, r.payload) for r in records.collect())
    kinds = back.select(
        warc.header_field(F.col("header"), "WARC-Record-ID").alias("id"),
        warc.header_field(F.col("header"), "WARC-Type").alias("type"),
        warc.header_field(F.col("header"), "WARC-Refers-To").alias("to"),
        warc.header_field(F.col("header"), "Content-Length").cast("int").alias("length"),
        warc.record_bytes(F.col("header"), F.col("payload")).alias("record"),
    ).collect()
    assert {r.id: (r.type, r.to) for r in kinds if r.id[10:-1] in ("1", "3", "7", "4", "5")} == {
        "<urn:page:1>": ("revisit", "<urn:page:7>"),
        "<urn:page:3>": ("revisit", "<urn:page:7>"),
        "<urn:page:7>": ("response", None),
        "<urn:page:4>": ("response", None),
        "<urn:page:5>": ("response", None),
    }
    for row in kinds:
        assert len(bytes(row.record).split(b"\r\n\r\n", 1)[1]) == row.length + 4


def test_damaged_payload_fails_the_read(spark, tmp_path):
    records = warc.warc_records(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"), "2024-01-01T00:00:00Z")
    warc.write_archive(records.withColumn("payload", F.lit(b"other")), str(tmp_path / "a"))
    with pytest.raises(Exception, match="differs from its digest"):
        warc.read_archive(spark, str(tmp_path / "a")).collect()


def test_pipeline_stages(spark, tmp_path):
    rng = random.Random(10)
    item = "one two three four five six seven eight nine ten eleven"
    prose = [" ".join(rng.choices([f"w{i}" for i in range(500)], k=60)) for _ in range(60)]
    rows = [(i, text, "ab"[i % 2]) for i, text in enumerate(prose)]
    rows += [(100 + i, f"{prose[i]} snarfle", "a") for i in range(20)]  # a made-up word stands for insults
    rows += [(200, prose[0], "a"), (201, f"{' '.join(f'x{i}' for i in range(40))} {item}", "b"), (202, None, None)]
    folder = str(tmp_path / uuid.uuid4().hex)
    docs = documents(spark, rows).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, 0, int(100 <= i < 200)) for i, _, _ in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, docs, folder)
    assert {r.doc_id for r in clean.collect()} == {i for i, _, _ in rows if not 100 <= i < 200}
    single = stages["near_duplicates"](spark, clean, folder)
    assert {r.doc_id for r in single.collect()} == {*range(60), 201, 202}
    without = stages["decontamination"](spark, single, folder)
    assert without.columns == docs.columns
    assert "seven" not in without.where("doc_id = 201").first().text
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "shard"]
    assert out.where("text like '%snarfle%' or text like '%seven%'").count() == 0
    assert os.path.isdir(folder)
