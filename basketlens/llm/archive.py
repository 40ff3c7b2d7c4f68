"""WARC records in a content-addressed archive.

Payloads are stored once under their SHA-256 digest, which is verified when they are
read.  The exact headers of all records are stored apart from them.  Joining the two
gives back every original record, which can be exported as WARC files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.storage import run_folder, saved

#: Smaller payloads are never replaced by a reference.
LEAST_BYTES = 1000
BREAK = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Archive:
    headers: DataFrame
    payloads: DataFrame


def _lines(*fields: tuple[str, F.Column]) -> F.Column:
    """Header lines; a field whose value is null is left out."""
    return F.concat_ws(BREAK, F.lit("WARC/1.1"), *(F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in fields))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = LEAST_BYTES) -> Archive:
    """Store a WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``).

    A null ``html`` is an empty payload.  Of the records with equal payloads of at
    least ``least_bytes``, the one with the largest ``page_id`` is the response and the
    others revisit it; where rows repeat that ``page_id``, one of them is the response.
    ``date`` is written as the time of the crawl.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    content = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    payloads = saved(
        content.groupBy("digest").agg(F.any_value("payload").alias("payload")), f"{path}/payloads", compression="zstd"
    )
    # Written once, so that the record numbers stay as they are.
    rows = saved(
        content.select(
            F.monotonically_increasing_id().alias("record"),
            "page_id",
            F.regexp_replace("url", r"\s", "%20").alias("url"),
            "digest",
            F.sha1("payload").alias("sha1"),
            F.octet_length("payload").alias("size"),
        ),
        f"{path}/records",
    )
    newest = rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max(F.struct("page_id", "record")).alias("newest"))
    newest = saved(newest, f"{path}/newest")
    joined = rows.join(newest, "digest", "left")
    revisit = F.coalesce(F.col("newest.record") != F.col("record"), F.lit(False))

    def name(page: str, record: str) -> F.Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(":"), F.col(record), F.lit(">"))

    header = _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", name("page_id", "record")),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        ("WARC-Refers-To", F.when(revisit, name("newest.page_id", "newest.record"))),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("Content-Type", F.lit("text/html; charset=utf-8")),
        ("Content-Length", F.when(revisit, 0).otherwise(F.col("size"))),
    )
    return Archive(saved(joined.select(header.alias("header"), "digest"), f"{path}/headers"), payloads)


def field(name: str) -> F.Column:
    """Value of a header line, null where there is none."""
    found = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1)
    return F.when(found != "", found)


def read_archive(archive: Archive) -> DataFrame:
    """Every record with its whole payload, revisits included.

    Fails if a stored payload doesn't have its digest.  Sizes and digests are taken
    once for each stored payload, before the join.
    """
    verified = F.when(F.sha2("payload", 256) == F.col("digest"), F.sha1("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("string")
    )
    payloads = archive.payloads.select(
        "digest", "payload", F.octet_length("payload").cast("bigint").alias("payload_bytes"), verified.alias("payload_digest")
    )

    def page(name: str) -> F.Column:
        return F.regexp_extract(field(name), r"^<urn:page:(-?\d+):", 1).try_cast("bigint")

    records = archive.headers.select(
        "header", "digest", page("WARC-Record-ID").alias("page_id"), field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to")
    )
    return records.join(payloads, "digest").drop("digest")


def export_warc(archive: Archive, path: str) -> None:
    """Write the records as gzipped WARC files; revisits carry no payload."""
    body = F.when(F.col("record_type") == "revisit", "").otherwise(F.col("payload").cast("string"))
    record = F.concat(F.col("header"), F.lit(2 * BREAK), body)
    read_archive(archive).select(record).write.text(path, compression="gzip", lineSep=2 * BREAK)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, and list the records that are read back."""
    pages = spark.read.parquet(f"{root.rstrip('/')}/pages.parquet")
    return read_archive(write_archive(pages, run_folder(spark, "archive"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
