"""Content-addressed web archive.

An archive folder holds two tables. ``payloads`` stores every different
payload once, under its SHA-256 digest. ``headers`` stores each record's exact
header bytes in WARC 1.1 form with the digest of its payload. Joining the two
gives back every record as it was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LINE_END = "\r\n"


def _header_sql() -> str:
    """SQL for a record's header block, its HTTP headers included."""
    line_end = f"'{LINE_END}'"
    http = f"concat('HTTP/1.1 200 OK', {line_end}, 'Content-Type: text/html; charset=utf-8', {line_end}, 'Content-Length: ', payload_bytes, {line_end}, {line_end})"
    lines = [
        "'WARC/1.1'",
        "concat('WARC-Type: ', if(revisit, 'revisit', 'response'))",
        "concat('WARC-Record-ID: <urn:page:', coalesce(cast(page_id AS string), ''), '>')",
        "concat('WARC-Target-URI: ', regexp_replace(url, '\\\\s', '%20'))",
        "concat('WARC-Date: ', date_format(written_at, \"yyyy-MM-dd'T'HH:mm:ss'Z'\"))",
        "concat('WARC-Payload-Digest: sha256:', digest)",
        f"if(revisit, '{'WARC-Profile: ' + REVISIT_PROFILE}', null)",
        "if(revisit, concat('WARC-Refers-To: <urn:page:', response_id, '>'), null)",
        "'Content-Type: application/http;msgtype=response'",
        f"concat('Content-Length: ', octet_length({http}) + if(revisit, 0, payload_bytes))",
    ]
    return f"encode(concat(concat_ws({line_end}, {', '.join(lines)}), {line_end}, {line_end}, {http}), 'UTF-8')"


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 1000) -> None:
    """Store every page of ``pages`` (``page_id``, ``url``, ``html``) as a record.

    The payload is the html in UTF-8; a null html is an empty payload. Of the
    records with an equal payload of at least ``min_revisit_bytes``, the one
    with the largest ``page_id`` is a response and the others revisit it;
    smaller payloads always make responses, but are stored once as well.
    Rows that repeat a response's id are responses too.
    """
    records = pages.selectExpr("page_id", "url", "coalesce(encode(html, 'UTF-8'), X'') AS payload")
    records = records.withColumn("digest", F.sha2("payload", 256))
    stored = records.groupBy("digest").agg(F.max("page_id").alias("response_id"), F.any_value("payload").alias("payload"))
    stored.withColumn("payload_bytes", F.octet_length("payload").cast("long")).write.parquet(f"{path}/payloads")

    known = pages.sparkSession.read.parquet(f"{path}/payloads").select("digest", "response_id", "payload_bytes")
    revisit = f"payload_bytes >= {int(min_revisit_bytes)} AND response_id IS NOT NULL AND NOT page_id <=> response_id"
    headers = records.drop("payload").join(known, "digest").selectExpr("*", f"{revisit} AS revisit", "to_utc_timestamp(current_timestamp(), current_timezone()) AS written_at")
    headers.selectExpr("digest", f"{_header_sql()} AS header").write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of an archive back.

    Returns ``page_id``, ``record_type``, ``refers_to``, ``url`` and
    ``digest`` as the record's header states them, the exact ``header``, and
    from the stored bytes ``payload``, ``payload_bytes`` and ``payload_sha1``.
    Each stored payload is checked against its digest; a damaged one stops
    the read.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select("digest", "payload")
    damaged = "raise_error(concat('damaged payload ', digest))"
    payloads = payloads.selectExpr("digest AS stored_digest", f"if(sha2(payload, 256) = digest, payload, {damaged}) AS payload")
    payloads = payloads.selectExpr("*", "cast(octet_length(payload) AS long) AS payload_bytes", "sha1(payload) AS payload_sha1")

    def field(name: str, pattern: str = "([^\\\\r]*)") -> str:
        return f"nullif(regexp_extract(text, '\\\\n{name}: {pattern}', 1), '')"

    headers = spark.read.parquet(f"{path}/headers").selectExpr("header", "decode(header, 'UTF-8') AS text").selectExpr(
        f"cast({field('WARC-Record-ID', '<urn:page:(-?\\\\d*)>')} AS long) AS page_id",
        f"{field('WARC-Type')} AS record_type",
        f"cast({field('WARC-Refers-To', '<urn:page:(-?\\\\d+)>')} AS long) AS refers_to",
        f"{field('WARC-Target-URI')} AS url",
        f"{field('WARC-Payload-Digest', 'sha256:([0-9a-f]+)')} AS digest",
        "header",
    )
    return headers.join(payloads, headers.digest == payloads.stored_digest).drop("stored_digest")


def warc_records(archive: DataFrame) -> DataFrame:
    """The complete WARC record of every row of ``read_archive``, as bytes."""
    body = "if(record_type = 'revisit', X'', payload)"
    return archive.selectExpr("page_id", f"concat(header, {body}, encode('{LINE_END * 2}', 'UTF-8')) AS record")
