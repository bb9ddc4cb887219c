"""WARC archives: an exact round trip, with pages that contain WARC text."""

import base64
import hashlib

import pytest

from spikewatch.llm.warc import read_warc, write_warc
from spikewatch.session import run_folder

FAKE = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


@pytest.mark.parametrize("split", ["128m", "1500"])
def test_round_trip(spark, split):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    html = [None, "", "<p>one</p>", "é\r\n\r\n\r\n x", "<p>one</p>", FAKE, FAKE * 3 + "tail", "before " + FAKE, "WARC/1.1\r\n",
            "same", "same", "same", "x" * 5_000] + [f"<p>page {i}</p>\r\n" * (i % 40) for i in range(300)]
    rows = [(i, None if i == 3 else f"http://a.org/{i} x", t, "y") for i, t in enumerate(html)]
    folder = run_folder(spark, "warc")
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string, digest string").coalesce(2), folder)
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        got = {r.page_id: r for r in read_warc(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
        spark.conf.set("spark.sql.files.openCostInBytes", before[1])
    last = {t or "": i for i, t in enumerate(html)}
    assert sorted(got) == list(range(len(html)))
    for i, text in enumerate(html):
        payload, r = (text or "").encode(), got[i]
        first = last[text or ""]
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first)), i
        assert r.payload_bytes == len(payload) and r.digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (None if r.payload is None else bytes(r.payload)) == (payload if first == i else None)
        assert r.url == (None if i == 3 else f"http://a.org/{i}%20x")


def test_repeated_rows_and_no_pages(spark):
    folder = run_folder(spark, "warc")
    write_warc(spark.createDataFrame([(1, "u", "a"), (1, "u", "a"), (None, None, "b"), (None, "u", "a")],
                                     "page_id long, url string, html string"), folder)
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in read_warc(spark, folder).collect()) == [
        (0, "response", None), (0, "revisit", 1), (1, "response", None), (1, "response", None)]
    folder = run_folder(spark, "warc")
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_warc(spark, folder).count() == 0


def test_urls_that_look_like_headers(spark):
    """Made-up URLs with line separators; each must stay inside its own header."""
    urls = {f"http://a/{c}Content-Length: 3": f"http://a/{e}Content-Length:%203"
            for c, e in [("\u2028", "%E2%80%A8"), ("\u0085", "%C2%85"), ("\r\n", "%0D%0A"), ("\n", "%0A"), ("\t", "%09"), ("\U0001f600", "\U0001f600")]}
    rows = [(i, u, f"<p>page {i} {u}</p>") for i, u in enumerate(urls)]
    folder = run_folder(spark, "warc")
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r.page_id: (r.url, bytes(r.payload).decode()) for r in read_warc(spark, folder).collect()}
    assert got == {i: (urls[u], html) for i, u, html in rows}
