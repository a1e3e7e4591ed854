"""A content-addressed archive of WARC records.

The archive is a folder with two tables. ``payloads`` keeps the bytes of each
distinct payload once, under their SHA-256 digest. ``headers`` keeps every
record's exact header text with the digest of its payload. Joining the two
gives the original records back; a payload that no longer matches its digest
fails the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_URI = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def _uri(record_id: Column) -> Column:
    return F.concat(F.lit(f"<{RECORD_URI}"), F.coalesce(record_id.cast("string"), F.lit("")), F.lit(">"))


def warc_records(
    pages: DataFrame,
    captured_at: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    revisit_from_bytes: int = 1000,
) -> DataFrame:
    """(header, digest, payload) for every page: a WARC 1.1 record each.

    Of pages with equal payloads of at least ``revisit_from_bytes``, the one
    with the largest id is the response and the others revisit it. A NULL
    payload is empty and a NULL URL gets no line. Repeats of the response's row
    are responses too, as are pages whose equals all have NULL ids.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    url = F.replace(F.replace(F.col(url_col), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    rows = pages.select(
        F.col(id_col).alias("id"),
        url.alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).cast("bigint").alias("bytes"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
        # Taken here, so that headers need no payload bytes in the join below.
        F.sha1(payload).alias("sha1"),
    )
    # Only repeated payloads have a row here, and none of them carries its bytes.
    shared = (
        rows.where(F.col("bytes") >= revisit_from_bytes)
        .groupBy("digest")
        .agg(F.max("id").alias("response"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    of = F.when(F.col("response") != F.col("id"), F.col("response"))
    revisit = of.isNotNull()
    length = F.lit(len(HTTP_HEADER)) + F.when(revisit, 0).otherwise(F.col("bytes"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _uri(F.col("id"))),
        _line("WARC-Date", F.lit(captured_at)),
        F.coalesce(_line("WARC-Target-URI", F.col("url")), F.lit("")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(_line("WARC-Refers-To", _uri(of)), _line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        _line("Content-Type", F.lit("application/http;msgtype=response")),
        _line("Content-Length", length.cast("string")),
        F.lit("\r\n" + HTTP_HEADER),
    )
    return rows.join(shared, "digest", "left").select(header.alias("header"), "digest", "payload")


def write_archive(records: DataFrame, folder: str) -> None:
    """Write records (header, digest, payload) as a new archive under ``folder``."""
    records.select("header", "digest").write.parquet(f"{folder}/headers")
    # Each task keeps one copy per payload before anything moves, so many copies cost no more than one.
    records.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{folder}/payloads")


def stored_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """(digest, payload) of every distinct payload, each checked against its digest."""
    stored = spark.read.parquet(f"{folder}/payloads")
    intact = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    return stored.withColumn(
        "payload", F.when(intact, F.col("payload")).otherwise(F.raise_error(F.lit("archived payload differs from its digest")))
    )


def stored_headers(spark: SparkSession, folder: str) -> DataFrame:
    """(header, digest) of every record."""
    return spark.read.parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """(header, payload) of every archived record."""
    return stored_headers(spark, folder).join(stored_payloads(spark, folder), "digest").select("header", "payload")


def header_field(header: Column, name: str) -> Column:
    """A named field's value, or NULL if the WARC header has no such line."""
    found = F.regexp_extract(header, rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def record_bytes(header: Column, payload: Column) -> Column:
    """The record as it stands in a WARC file: a revisit leaves its payload out."""
    revisit = header_field(header, "WARC-Type") == "revisit"
    return F.concat(header.cast("binary"), F.when(revisit, F.lit(b"")).otherwise(payload), F.lit(b"\r\n\r\n"))
