"""Write web pages as WARC archives and read them back, trusting no magic inside a payload.

Archives are plain concatenated records, so many tasks can read one file. Each
task cuts its part at every ``WARC/1.1`` line and emits the candidate's offset
and the offset where its successor must start. Only candidates on the chain
from the start of the file are records; pointer jumping finds them in a
logarithmic number of steps. A page that itself contains WARC text is put
together again from its pieces.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm.staging import staged

MAGIC = "WARC/1.1\r\n"
GAP = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column."""
    digest = F.sha1(payload)
    # Five hexadecimal digits are four digits of base 32.
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _escaped(url: Column) -> Column:
    """A URL with white space, control and line-separator characters percent-encoded, so that it stays one header line."""
    unsafe = r"[\p{Cc}\p{Z}]"
    encoded = F.transform(F.split(url, ""), lambda c: F.when(c.rlike(unsafe), F.replace(F.url_encode(c), F.lit("+"), F.lit("%20")))
                          .otherwise(c))
    return F.when(url.rlike(unsafe), F.array_join(encoded, "")).otherwise(url)


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               smallest_revisit: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """One record per page under ``path``.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes, the one
    with the largest id is a ``response``; the others are ``revisit`` records
    that refer to it and hold HTTP headers only. A NULL html is an empty payload,
    a NULL url leaves its header out. Rows that repeat the largest id, or that
    have no id while no equal page has one, are responses.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), _escaped(F.col(url_col)).alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", payload_digest(F.col("html").cast("binary")))
    # Pages without an equal one are not in this table, so it is small unless many pages repeat.
    repeated = staged(rows.where(F.octet_length("html") >= smallest_revisit).groupBy("digest").agg(
        F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null").drop("n"), "equal_payloads")
    rows = rows.join(repeated, "digest", "left").withColumn("revisit", F.coalesce(~F.col("id").eqNullSafe(F.col("first")) &
                                                                          F.col("first").isNotNull(), F.lit(False)))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html"), F.lit(GAP))
    block = F.when(F.col("revisit"), http).otherwise(F.concat(http, "html"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    headers = F.concat_ws(
        "\r\n", F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("id")), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(F.col("revisit"), F.concat(F.lit("WARC-Refers-To: "), name("first"), F.lit(f"\r\nWARC-Profile: {PROFILE}"))),
        F.lit("Content-Type: application/http; msgtype=response"), F.concat(F.lit("Content-Length: "), F.octet_length("block")))
    record = rows.select("*", block.alias("block")).select(F.concat(F.lit(MAGIC), headers, F.lit(GAP), "block"))
    record.write.option("lineSep", GAP).text(path)


def _header(text: Column, name: str) -> Column:
    # Only CR LF ends a header line; a pattern's own line starts would follow other separators too.
    value = F.regexp_extract(text, rf"(?is)(?:^|\r\n){name}:[ \t]*(.*?)(?:\r\n|\z)", 1)
    return F.when(value != "", value)


def _broken_pieces(pieces: pd.DataFrame) -> pd.DataFrame:
    """Pieces of one file that are not a whole record, with the offset of the record they belong to."""
    pieces = pieces.sort_values(["block", "seq"], ignore_index=True)
    size = pieces["size"].to_numpy()
    # The first piece is what precedes the first magic.
    start = np.cumsum(np.concatenate([[0], size[:-1] + len(MAGIC)])) - len(MAGIC)
    end = start[-1] + len(MAGIC) + size[-1]
    after = np.where(pieces["length"].isna(), -1, start + len(MAGIC) + pieces["head"] + pieces["length"].fillna(0) + 2 * len(GAP))
    n = len(start)
    jump = np.searchsorted(start, after)
    jump = np.where((jump < n) & (start[np.minimum(jump, n - 1)] == after), jump, n)
    jump, on_chain = np.append(jump, n), np.zeros(n + 1, dtype=bool)
    follower = jump.copy()
    on_chain[1 if n > 1 and start[1] == 0 else n] = True
    while (jump < n).any():  # every step doubles the part of the chain that is known
        on_chain[jump[on_chain]] = True
        jump = jump[jump]
    record = on_chain[:n] & ((follower[:n] < n) | (after == end))
    last = np.maximum.accumulate(np.where(record, np.arange(n), -1))
    owner = np.where((last >= 0) & (start < after[np.maximum(last, 0)]), start[np.maximum(last, 0)], -1)
    owner[0] = -1
    whole = record & ((follower[:n] == np.arange(1, n + 1)) | (np.arange(n) == n - 1))
    out = pieces.assign(owner=owner, start=start)[~whole]
    return out[["file", "block", "seq", "owner", "start"]]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, url, record_type, refers_to, payload_bytes, digest, payload) of every record.

    A revisit has a NULL payload; its length and digest are those of the page it
    stands for. What follows a damaged record in its file is left out.
    """
    pieces = staged(spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"), "value"), "warc_pieces")
    head = F.substring_index("value", GAP, 1)
    links = pieces.select("file", "block", "seq", F.octet_length("value").alias("size"), F.octet_length(head).alias("head"),
                          _header(head, "Content-Length").try_cast("double").alias("length"))
    # One file's candidates: some 40 bytes each, and archives are about 1 GB by convention.
    broken = staged(links.groupBy("file").applyInPandas(
        _broken_pieces, "file string, block long, seq long, owner long, start long"), "warc_broken")
    whole = pieces.join(broken, ["file", "block", "seq"], "left_anti").select("value")
    parts = pieces.join(broken.where("owner >= 0"), ["file", "block", "seq"]).groupBy("file", "owner").agg(
        F.array_sort(F.collect_list(F.struct("start", "value"))).alias("parts"))
    joined = parts.select(F.array_join(F.transform("parts", lambda p: p["value"]), MAGIC).alias("value"))

    records = whole.unionByName(joined).select(head.alias("head"), F.col("value").cast("binary").alias("raw"))
    length = _header(F.col("head"), "Content-Length").cast("int")
    records = records.select("head", F.substring("raw", F.octet_length("head") + F.lit(1 + len(GAP)), length).alias("block"))
    records = records.select("head", "block", F.substring_index(F.col("block").cast("string"), GAP, 1).alias("http"))
    number = lambda name: F.regexp_extract(_header(F.col("head"), name), r"(\d+)>$", 1).try_cast("long")
    kind = _header(F.col("head"), "WARC-Type")
    return records.select(
        number("WARC-Record-ID").alias("page_id"), _header(F.col("head"), "WARC-Target-URI").alias("url"),
        kind.alias("record_type"), number("WARC-Refers-To").alias("refers_to"),
        _header(F.col("http"), "Content-Length").cast("long").alias("payload_bytes"),
        F.substring_index(_header(F.col("head"), "WARC-Payload-Digest"), ":", -1).alias("digest"),
        F.when(kind == "response", F.substring("block", F.octet_length("http") + F.lit(1 + len(GAP)), F.lit(2**31 - 1)))
        .alias("payload"))
