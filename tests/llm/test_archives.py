import hashlib

import pytest
from turnout.llm.archives import candidates, reached, read_archives, write_archives
from turnout.session import work_path

FAKE = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # made up: a record inside a page


def test_round_trip(spark):
    big = "<p>é漢 same page</p>" * 90
    pages = [(1, "http://a/1", big), (7, "http://a/7", big), (3, None, big), (4, "u\r\nX: y", FAKE * 2), (5, "u", None), (6, "u", "")]
    pages += [(8, "u", "short"), (9, "u", "short"), (10, "u", "tail\r\n\r\n"), (11, "u", FAKE[:30]), (11, "u", FAKE[:30]), (None, "u", "x")]
    path = work_path(spark, "test-archives")
    source = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int")
    write_archives(source, path, records_per_file=3)
    got = {r.record_id: r for r in read_archives(spark, path).collect()}
    assert read_archives(spark, path).count() == len(pages)
    for page, _, html in pages[:-1]:
        r, data = got[f"urn:page:{page}"], (html or "").encode()
        revisit = page in (1, 3)
        assert r.record_type == ("revisit" if revisit else "response") and r.refers_to == ("urn:page:7" if revisit else None)
        assert r.digest == hashlib.sha1(data).hexdigest() and bytes(r.payload) == (b"" if revisit else data)
    assert got["urn:page:4"].url == "u%0D%0AX: y" and got["urn:page:3"].url is None


def test_chain_follows_only_true_records():
    data = b"".join(f"WARC/1.0\r\nContent-Length: {len(b)}\r\n\r\n{b}\r\n\r\n".encode() for b in ["x", FAKE * 3, "", "WARC/1.0", FAKE] * 40)
    starts, following, _ = candidates(data)
    want, at = set(), 0
    while at < len(data):
        want.add(at)
        at = following[list(starts).index(at)]
    chain = reached(starts, following, len(data))
    assert set(starts[chain]) == want and len(want) == 200 < len(starts)
    with pytest.raises(ValueError):
        reached(*candidates(data[:-5])[:2], len(data) - 5)
    assert not reached(*candidates(b"")[:2], 0).any()


def test_no_pages(spark):
    path = work_path(spark, "test-archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0
