"""Archives read back against the pages written to them."""

import hashlib

from gridlens.llm import warc


def test_round_trip(spark, scratch):
    big = "<p>" + "hello wörld " * 40
    rows = [(i, f"http://a.example/{i}", f"<html>page {i} {'text ' * (i % 50)}</html>") for i in range(300)]
    rows += [(400, None, big), (401, "http://x/ \r\nWARC-Type: y", big), (399, "é", big), (402, "u", None), (403, "u", ""), (404, "u", "s"), (405, "u", "s")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = f"file://{scratch}/archives"
    files = warc.write_archives(pages, folder)
    got = {r["page_id"]: r for r in warc.read_archives(files, folder).collect()}
    assert len(got) == len(rows) == sum(r["records"] for r in files.collect())
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), got[page_id]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 399) if page_id in (400, 401) else ("response", None))
        assert r["payload"] == (None if page_id in (400, 401) else payload)
    empty = warc.write_archives(pages.limit(0), folder)
    assert empty.count() == 0 and warc.read_archives(empty, folder).count() == 0


def test_pages_that_share_an_id_keep_their_own_text(spark, scratch):
    one, two, new = ("<p>" + word * 60 for word in ("one ", "two ", "new "))
    pages = spark.createDataFrame([(1, "a", one), (2, "b", two), (5, "c", one), (5, "d", two), (5, "e", new)], "page_id long, url string, html string")
    folder = f"file://{scratch}/archives"
    got = warc.read_archives(warc.write_archives(pages, folder), folder).where("page_id = 5").collect()
    assert sorted((r["url"], r["refers_to"], r["payload"]) for r in got) == [("c", 1, None), ("d", 2, None), ("e", None, new.encode())]


def test_large_ids_stay_exact(spark, scratch):
    text = "<p>" + "word " * 60
    rows = [(2**60 + 1, "a", text), (2**60 + 3, "b", text), (2**60 + 5, "c", None)]
    folder = f"file://{scratch}/archives"
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = warc.read_archives(warc.write_archives(pages, folder), folder).collect()
    assert {(r["page_id"], r["refers_to"]) for r in got} == {(2**60 + 1, None), (2**60 + 3, 2**60 + 1), (2**60 + 5, None)}
