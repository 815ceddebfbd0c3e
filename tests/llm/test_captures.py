"""Archives: exact round trip, repeated payloads, and lookups by URL."""
import hashlib

from gridframes.llm import captures as C
from gridframes.plans.materialize import Workspace


def test_round_trip_and_lookup(spark, monkeypatch):
    monkeypatch.setattr(C, "BLOCK_LINES", 3)
    big = "<p>é\r\n\r\nWARC/1.1</p>" * 80
    rows = [(i, f"http://h{i % 3}.example.com/p?{i}", f"<p>{i}</p>" * 150, "x") for i in range(20)]
    rows += [(30, "http://a b.example.com/é\r\nX: y", big, "x"), (31, None, big, "x"), (32, "http://[bad", big, "x"),
             (33, "u", None, "x"), (34, "u", "", "x"), (35, "u", "short", "x"), (36, "u", "short", "x"), (None, "n", "no id", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, file string")
    work = Workspace(spark, "test")
    archive = C.write_archive(pages, work)
    got = {r.page_id: r for r in C.read_archive(archive, work).collect()}
    assert len(got) == len(rows)
    for page, url, html, _ in rows:
        payload, r = (html or "").encode(), got[page]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(payload), hashlib.sha1(payload).hexdigest())
        revisit = page in (30, 31)
        assert (r.record_type, r.refers_to) == (("revisit", 32) if revisit else ("response", None))
        assert r.payload == (None if revisit else payload)
    found = C.read_archive(archive, work, [rows[4][1], "u", "http://none.example.com/"]).collect()
    assert sorted(r.page_id for r in found) == [4, 33, 34, 35, 36]


def test_many_captures_of_one_url(spark, monkeypatch):
    """One URL fills many blocks and parts of the index; repeated rows come back once per record."""
    monkeypatch.setattr(C, "BLOCK_LINES", 4)
    rows = [(2**60 + i, "http://hot.example.com/", f"{i}") for i in range(150)] + [(7, f"http://x.example.com/{i}", "") for i in range(20)]
    rows += [(None, "http://hot.example.com/", "no id"), (5, "http://b.example.com/", "twice"), (5, "http://b.example.com/", "twice")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    work = Workspace(spark, "test")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        archive = C.write_archive(pages, work)
        assert archive.index.count() > 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    read = lambda found: sorted((r.page_id or 0, r.url, r.payload.decode()) for r in found.collect())
    expected = lambda keep: sorted((r[0] or 0, r[1], r[2]) for r in rows if keep(r))
    assert read(C.look_up(archive, work, pages.select("url", "page_id"))) == expected(lambda r: True)
    assert read(C.read_archive(archive, work, [rows[0][1]] * 2)) == expected(lambda r: r[1] == rows[0][1])
    some = spark.createDataFrame([(rows[9][1], rows[9][0]), (rows[0][1], None), (rows[0][1], 1), ("http://x.example.com/3", 7)], "url string, page_id long")
    assert read(C.look_up(archive, work, some)) == expected(lambda r: r in (rows[9], rows[170], rows[153]))


def test_empty_table(spark):
    work = Workspace(spark, "test")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert C.read_archive(C.write_archive(pages, work), work).count() == 0


def test_url_key():
    assert C.url_key("HTTPS://Www.Example.com/a/b?c=1") == "com,example,www)/a/b?c=1"
    assert C.url_key("http://example.com") == "com,example)/"
