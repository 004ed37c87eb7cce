"""Web archives without repeated payloads.

Pages become WARC 1.1 records.  Of equal payloads the first is stored, and the
others become revisit records that refer to it.  Only digests and ids are
shuffled to find them.  Records are written and read as text with their own
separator, so archives of any size are streamed and never held whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.frames import saved

END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_SCHEME = "urn:x-page:"


def resolve_revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html", least_bytes: int = 100) -> DataFrame:
    """The pages that repeat the payload of one with a smaller id: id, digest and refers_to, the smallest id with that payload.

    Payloads under ``least_bytes`` bytes, and those of pages without an id,
    are always stored.  Null payloads count as empty.  A repeated id counts as
    a page for each of its payloads.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    headers = saved(
        pages.select(F.col(id_col).alias("id"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("bytes"))
        .where((F.col("bytes") >= least_bytes) & F.col("id").isNotNull()).select("id", "digest")
    )
    first = saved(headers.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return headers.join(first, "digest").where("id > refers_to").select("id", "digest", "refers_to").distinct()


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_bytes: int = 100,
    compression: str = "gzip",
) -> None:
    """Write one record per page, and one that describes the archive, to the new folder ``path``.

    Control characters and blanks in a URL are dropped; a null URL leaves its
    header out, and a null id an empty one.  A gzipped file is one stream, to be
    read from its start; for readers that jump to a record set ``compression``
    to ``none``.
    """
    revisits = saved(resolve_revisits(pages, id_col, payload_col, least_bytes))
    name = lambda c: F.concat(F.lit(f"<{ID_SCHEME}"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    line = lambda key, value: F.coalesce(F.concat(F.lit(f"{key}: "), value, F.lit(END)), F.lit(""))
    again = F.col("refers_to").isNotNull()
    payload = F.col("payload")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
        F.octet_length(payload).cast("string"), F.lit(END + END),
    )
    block = F.when(again, http).otherwise(F.concat(http, payload))
    archive = str(uuid.uuid4())
    record = F.concat(
        F.lit(_start(archive)),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", name(F.col("page"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        line("WARC-Refers-To", F.when(again, name(F.col("refers_to")))),
        line("WARC-Profile", F.when(again, PROFILE)),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(END), block,
    )
    stored = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), F.coalesce(payload_col, F.lit("")).alias("payload"))
    joined = stored.withColumn("payload_digest", F.sha2("payload", 256)).join(
        revisits, (F.col("page") == F.col("id")) & (F.col("payload_digest") == F.col("digest")), "left"
    )
    about = f"software: silverline{END}format: WARC File Format 1.1{END}"
    head = ["WARC/1.1", "WARC-Type: warcinfo", f"WARC-Record-ID: <urn:uuid:{archive}>", "Content-Type: application/warc-fields", f"Content-Length: {len(about)}"]
    date = F.date_format(F.current_timestamp(), f"'{END}WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'")
    info = pages.sparkSession.range(1, numPartitions=1).select(F.concat(F.lit(END.join(head)), date, F.lit(END + END + about)).alias("value"))
    records = joined.select(record.alias("value")).unionByName(info)
    records.write.option("lineSep", END + END).option("compression", compression).text(path)


def _start(archive: str) -> str:
    """What each record of an archive set begins with; its random id cannot occur in a payload.  The record about the archive begins otherwise."""
    return f"WARC/1.1{END}WARC-Warcinfo-ID: <urn:uuid:{archive}>{END}"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of archives written by ``write_archives``.

    Returns record_id (null if the page had none), record_type, url, refers_to, payload_digest,
    payload_bytes and payload (null for revisits).  A record whose length
    differs from its header fails the read.
    """
    lines = spark.read.option("lineSep", END).text(path)
    head = lines.where(F.col("value").startswith("WARC-Warcinfo-ID: ")).first()
    archive = head[0].partition("urn:uuid:")[2].rstrip(">") if head else "none"
    records = spark.read.option("lineSep", _start(archive)).text(path).where((F.col("value") != "") & ~F.col("value").startswith("WARC/"))
    cut = records.select(
        F.substring_index("value", END + END, 1).alias("head"),
        F.expr(f"substring(value, instr(value, '{_sql(END + END)}') + 4)").alias("block"),
    ).withColumn("block", F.expr("substring(block, 1, length(block) - 4)"))
    field = lambda key: F.regexp_extract("head", rf"(?:^|\r\n){key}: ([^\r]*)", 1)
    found = lambda c: F.when(c != "", c)
    number = lambda c: F.regexp_extract(c, rf"<{ID_SCHEME}([^>]*)>", 1)
    whole = F.octet_length("block") == field("Content-Length").cast("bigint")
    body = F.expr(f"substring(block, instr(block, '{_sql(END + END)}') + 4)")
    stored = field("WARC-Type") == "response"
    payload: Column = F.when(~whole, F.raise_error(F.lit("A record's length differs from its header"))).when(stored, body)
    return cut.select(
        found(number(field("WARC-Record-ID"))).alias("record_id"),
        field("WARC-Type").alias("record_type"),
        found(field("WARC-Target-URI")).alias("url"),
        found(number(field("WARC-Refers-To"))).alias("refers_to"),
        found(field("WARC-Payload-Digest")).alias("stated_digest"),
        F.regexp_extract("block", r"Content-Length: (\d+)", 1).cast("bigint").alias("stated_bytes"),
        payload.alias("payload"),
    ).select(
        "record_id", "record_type", "url", "refers_to",
        F.coalesce(F.sha2("payload", 256), F.substring_index("stated_digest", ":", -1)).alias("payload_digest"),
        F.coalesce(F.octet_length("payload").cast("bigint"), "stated_bytes").alias("payload_bytes"),
        "payload",
    )


def _sql(text: str) -> str:
    return text.replace("\r", "\\r").replace("\n", "\\n")
