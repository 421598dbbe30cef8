"""A content-addressed web archive: WARC record headers and payloads kept apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.sized import broadcast_if_small

CRLF = "\r\n"
#: Digits of base 32 as Spark's ``conv`` writes them, and as WARC digests do (RFC 4648).
CONV_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base 32, as in ``WARC-Payload-Digest``."""
    digest = F.sha1(payload)
    fifths = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*fifths), CONV_DIGITS, BASE32_DIGITS)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _heads(pages: DataFrame, date: str) -> Column:
    """Everything of a record up to its payload: WARC headers, then the HTTP headers that open its block."""
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        pages.payload_bytes.cast("string"),
        F.lit(CRLF * 2),
    )
    revisit = pages.record_type == "revisit"
    block = F.length(http) + F.when(revisit, 0).otherwise(pages.payload_bytes)
    fields = [
        ("WARC-Type", pages.record_type),
        ("WARC-Record-ID", _record_id(pages.page_id)),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), pages.payload_digest)),
        ("WARC-Refers-To", F.when(revisit, _record_id(pages.original))),
        ("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", block.cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    return F.concat(F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines), F.lit(CRLF * 2), http)


def write_archive(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", min_bytes: int = 0) -> None:
    """Archive pages (page_id, url, html) below ``folder``, storing equal payloads once.

    ``records`` has the exact head of every page's record and the SHA-256 of its
    payload; ``payloads`` has each distinct payload under that digest.  Of the
    records with equal payloads of at least ``min_bytes`` bytes, that with the
    largest page_id is the response and the others revisit it; smaller payloads
    are all responses.

    A NULL html is an empty payload, a NULL url gives no target line, and a NULL
    page_id comes before all others.  Repeated rows each get a record; those that
    repeat the response are responses too.  Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumn(
        "key", F.unhex(F.sha2("payload", 256))
    )
    digests = rows.select(
        "page_id",
        "url",
        "key",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
    )
    originals = (
        digests.groupBy("key", "page_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("key")
        .agg(F.max(F.struct("page_id", "copies")).alias("last"))
        .select("key", F.col("last.page_id").alias("original"), F.col("last.copies").alias("copies"))
    )
    stored = ~F.col("page_id").eqNullSafe(F.col("original"))
    records = digests.join(originals, "key").withColumns(
        {
            "surplus": stored,
            "record_type": F.when(stored & (F.col("payload_bytes") >= min_bytes), "revisit").otherwise("response"),
        }
    )
    records.withColumn("head", _heads(records, date)).select(
        "page_id", "surplus", "copies", "key", "head"
    ).write.parquet(f"{folder}/records")

    # payloads are written from where they lie: only the keys of pages that store none, or whose row is repeated, move
    written = pages.sparkSession.read.parquet(f"{folder}/records")
    apart = broadcast_if_small(written.filter("surplus OR copies > 1").select("page_id", "key", "surplus").distinct())
    same = rows.page_id.eqNullSafe(apart.page_id) & (rows.key == apart.key)
    single = rows.join(apart, same, "left_anti").select("key", "payload")
    repeated = rows.join(apart.filter("NOT surplus"), same, "left_semi").select("key", "payload").dropDuplicates(["key"])
    single.unionByName(repeated).write.parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Put the records of an archive together again, one row per record.

    Each payload is checked against its digest, once, before it is joined to the
    heads that name it; a payload that fails the check stops the job.

    Output: page_id, url, record_type and refers_to (from the head), head,
    payload, payload_bytes and payload_digest (of the payload as stored).
    """
    checked = F.when(F.unhex(F.sha2("payload", 256)) == F.col("key"), F.col("payload")).otherwise(
        F.raise_error(F.lit("archive payload does not match its digest"))
    )
    payloads = (
        spark.read.parquet(f"{folder}/payloads")
        .select("key", checked.alias("payload"))
        .select(
            "key",
            "payload",
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            base32_sha1(F.col("payload")).alias("payload_digest"),
        )
    )

    def field(name: str, pattern: str = "([^\r]*)") -> Column:
        return F.nullif(F.regexp_extract("head", f"\r\n{name}: {pattern}\r\n", 1), F.lit(""))

    heads = spark.read.parquet(f"{folder}/records").select(
        "key",
        "head",
        field("WARC-Record-ID", "<urn:page:(-?[0-9]*)>").cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To", "<urn:page:(-?[0-9]*)>").cast("long").alias("refers_to"),
    )
    return heads.join(payloads, "key").select(
        "page_id", "url", "record_type", "refers_to", "head", "payload", "payload_bytes", "payload_digest"
    )


def export_warc(records: DataFrame, folder: str) -> None:
    """Write records of ``read_archive`` as plain WARC files, one per partition.

    A record is its head, then the payload unless it revisits another, then two
    line ends, which the text writer adds.
    """
    body = F.when(F.col("record_type") == "revisit", F.lit("")).otherwise(F.col("payload").cast("string"))
    records.select(F.concat("head", body).alias("value")).write.option("lineSep", CRLF * 2).text(folder)
