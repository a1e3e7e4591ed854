"""Jobs over a folder of tables (``<name>.parquet``), one per operation of this package."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlab.llm import (
    decontaminate,
    exact_copies,
    fill_in_middle,
    mixing,
    page_text,
    secret_scan,
    sharding,
    simhash,
    token_counts,
    toxicity,
    vector_links,
    warc,
)
from spendlab.session import workspace
from spendlab.sources.tables import read_table


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=3, max_distance=2)
    return found.withColumn("fingerprint", simhash.fingerprint_text(F.col("fingerprint")))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, with shards of near-equal bytes."""
    placed = sharding.place_documents(read_table(spark, sf_dir, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes of every document, repetitions counted."""
    mixed = mixing.mix_sources(read_table(spark, sf_dir, "documents"), weights=(3, 1, 2), share=1.5, max_epochs=2)
    return mixed.select(
        F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page as a WARC record, then describe the records read back."""
    folder = f"{workspace(spark)}/warc-{uuid.uuid4().hex}"
    # The pages table has no capture time, so all records carry the same one.
    warc.write_archive(warc.warc_records(read_table(spark, sf_dir, "pages"), "1970-01-01T00:00:00Z"), folder)

    def number(name: str) -> Column:
        return F.regexp_extract(warc.header_field(F.col("header"), name), r"(-?\d+)>$", 1)

    # Each payload is measured once, and only the two values are joined to the records that have it.
    measured = warc.stored_payloads(spark, folder).select(
        "digest", F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
    )
    described = warc.stored_headers(spark, folder).select(
        "digest",
        number("WARC-Record-ID").try_cast("bigint").alias("page_id"),
        warc.header_field(F.col("header"), "WARC-Type").alias("record_type"),
        number("WARC-Refers-To").try_cast("bigint").alias("refers_to"),
    )
    return described.join(measured, "digest").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is text of benchmark items, and of which."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    marked, n_words, spans, items = decontaminate.mark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    n_hit = F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    # An item without an id has no name to list, so it does not count as one.
    named = F.filter(items, lambda x: x.isNotNull())
    names = F.array_sort(F.transform(named, lambda x: x.cast("string")))
    return marked.select(
        "doc_id",
        F.col(n_words).alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(named).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024."""
    counted = token_counts.count_tokens(read_table(spark, sf_dir, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def linked_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding at a cosine of 0.9."""
    return vector_links.link_vectors(read_table(spark, sf_dir, "embeddings"), min_cosine=0.9)


def toxic_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected toxicity grade of every document, and whether it is nearer to toxic than to clean."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.with_severity(docs, model).select("doc_id", "severity", (F.col("severity") >= 0.5).alias("toxic"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    found = page_text.extract_text(read_table(spark, sf_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and position of the secrets in every document."""
    rules = secret_scan.BASE_RULES + secret_scan.MORE_RULES
    found = secret_scan.find_secrets(read_table(spark, sf_dir, "documents"), rules=rules)
    base = F.filter("spans", lambda s: s["rule"] < len(secret_scan.BASE_RULES))
    return found.select(
        "doc_id",
        *(
            secret_scan.count_of(F.col("spans"), i).alias(f"n_{rule.kind}")
            for i, rule in enumerate(secret_scan.BASE_RULES)
        ),
        F.sha2(secret_scan.span_text(base, rules).cast("binary"), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("spans"), rules).alias("spans"),
    )


def middles_filled_in(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How every document is rearranged to train filling in its middle, and the text found back from the result."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    written = fill_in_middle.fill_in_middle(docs)
    back = fill_in_middle.restore(written, F.col("fim.form"))
    return back.select(
        "doc_id",
        F.col("fim.n_tokens").alias("n"),
        "fim.form",
        "fim.prefix_chars",
        "fim.middle_chars",
        F.col("fim.sha256").alias("output_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("restored_sha256"),
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, how many have its text and which of them stays."""
    found = exact_copies.find_copies(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
