import gzip
import hashlib
import os

from quiver.llm.warc import archive_folder, read_archives, write_archives
from tests.llm.rows import prose

PAGES = [
    (1, "http://a.example/1", "<p>é</p>" * 50), (2, None, "<p>é</p>" * 50), (3, "http://a.example/\r\nX: y z", None), (4, "u", ""),
    (5, "u", "short"), (6, "u", "short"), (7, "u", "WARC/1.1\r\n\r\n\r\n\r\n" * 20), (-8, "u", prose(100_000)), (9, "u", prose(100_000)),
    (None, "u", "x" * 100), (10, "u", "x" * 99), (11, "u", "x" * 99),
]


def test_pages_survive_the_round_trip_in_small_chunks(spark):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").repartition(3)
    archives = write_archives(pages, archive_folder(spark), chunk_bytes=1000)
    rows = read_archives(archives, chunk_bytes=777).collect()
    assert max(len(r["data"]) for r in rows) == 777
    for page, _, html in PAGES:
        payload = (html or "").encode()
        own = sorted((r for r in rows if r["page_id"] == page), key=lambda r: r["chunk"])
        same = [p for p, _, h in PAGES if p is not None and (h or "").encode() == payload]
        first = min(same) if same and len(payload) >= 100 else page
        assert own[-1]["last"] and not any(r["last"] for r in own[:-1])
        assert (own[-1]["payload_bytes"], own[-1]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (own[0]["record_type"], own[0]["refers_to"]) == (("response", None) if first == page else ("revisit", first))
        if first == page:
            assert b"".join(r["data"] for r in own) == payload
            done = b"".join(r["data"] for r in own[:2])
            assert own[:2][-1]["payload_digest"] == hashlib.sha256(done).hexdigest()


def test_archives_are_plain_warc_files(spark):
    pages = spark.createDataFrame(PAGES[:1], "page_id bigint, url string, html string")
    file = write_archives(pages, archive_folder(spark)).first()["file"]
    with gzip.open(os.path.abspath(file.removeprefix("file:"))) as stream:
        head, http, payload = stream.read().split(b"\r\n\r\n")[:3]
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and f"Content-Length: {len(http) + 4 + len(payload)}".encode() in head
    assert payload.decode() == PAGES[0][2]


def test_repeated_rows_and_empty_table(spark):
    pages = spark.createDataFrame(PAGES[:1] * 2, "page_id bigint, url string, html string")
    rows = read_archives(write_archives(pages, archive_folder(spark))).collect()
    assert [r["record_type"] for r in rows] == ["response", "response"]
    assert read_archives(write_archives(pages.limit(0), archive_folder(spark))).count() == 0
