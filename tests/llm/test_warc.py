import base64
import gzip
import hashlib

import pytest

from eventide.llm.warc import read_archives, write_archives


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("chunk", [1 << 20, 7])
def test_round_trip(spark, tmp_path, chunk):
    long = "<p>é€😀</p>" * 200
    # Made-up pages: equal, repeated, empty and null payloads, text that looks like archive headers.
    rows = [(1, "http://a/", long), (2, "http://b/\r\nX: y", long), (9, None, long), (3, "http://c/", "WARC/1.1\r\nContent-Length: 5\r\n\r\n"),
            (4, "", ""), (5, "u", None), (6, "u", "once"), (7, "r", "twice"), (7, "r", "twice"), (None, "n", "no id"), (None, "m", "no id"), (None, "k", "once")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, place string").repartition(4)
    archives = write_archives(pages, str(tmp_path), chunk)
    assert sum(r.records for r in archives.collect()) == len(rows)
    got = read_archives(archives, str(tmp_path), chunk).collect()
    ends = [r for r in got if r["last"]]
    owners = {}
    for page, _, html in rows:
        owners[html or ""] = max(owners.get(html or "", -1), -1 if page is None else page)
    expected = []
    for page, _, html in rows:
        owner = owners[html or ""]
        expected.append((str(page), len((html or "").encode()), digest(html), None if page == owner and page != 7 else str(owner)))
    simple = [e for e in expected if e[0] not in ("7", "None")]
    assert sorted((str(r.page), r.payload_bytes, r.payload_digest, r.refers_to) for r in ends if r.page not in ("7", None)) == sorted(simple)
    assert sorted((r.record_type, r.refers_to) for r in ends if r.page == "7") == [("response", None), ("revisit", "7")]
    assert sorted((r.record_type, str(r.refers_to), r.payload_digest) for r in ends if r.page is None) == sorted(
        [("response", "None", digest("no id")), ("revisit", "None", digest("no id")), ("revisit", "6", digest("once"))])
    payloads = {}
    for r in sorted((r for r in got if r.record_type == "response"), key=lambda r: r.number):
        assert len(r.data) <= chunk
        payloads[r.payload_digest] = payloads.get(r.payload_digest, b"") + r.data
        assert r.digest_so_far == base64.b32encode(hashlib.sha1(payloads[r.payload_digest]).digest()).decode()
    assert payloads == {digest(h): (h or "").encode() for _, _, h in rows}


def test_damaged_payload_is_an_error(spark, tmp_path):
    archives = write_archives(spark.createDataFrame([(1, "u", "some text")], "page_id long, url string, html string"), str(tmp_path))
    path = tmp_path / archives.first().file
    # Corrupted on purpose: one word of the payload is changed.
    path.write_bytes(gzip.compress(gzip.decompress(path.read_bytes()).replace(b"some", b"same")))
    with pytest.raises(Exception, match="doesn't match its digest"):
        read_archives(archives, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    archives = write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path))
    assert archives.collect() == [] and read_archives(archives, str(tmp_path)).collect() == []


def test_repeated_pages_in_split_partitions_are_written_once(spark, tmp_path):
    rows = [(7, "u", "the same page " * 400)] * 200 + [(i, "u", f"page {i} " * 40) for i in range(100, 400)]
    small = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(20)
        archives = write_archives(pages, str(tmp_path))
        assert sum(r.records for r in archives.collect()) == len(rows)
        assert read_archives(archives, str(tmp_path), data=False).where("last").count() == len(rows)
    finally:
        for key in small:
            spark.conf.unset(key)
