"""Web archives: exact round trips, and filters decided from headers."""

import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from tripwire.llm import page_archives, warc

PAGES = [
    (1, "http://a.io/é x\r\n", "x" * 1200), (2, "http://b.io/", "x" * 1200), (3, None, "x" * 999), (4, "u", "x" * 999),
    (5, "v", None), (6, "w", ""), (7, "x", "é\r\n\r\nWARC/1.1\r\n" * 200_000), (None, "y", "x" * 1200), (8, "z", "Content-Length: 5\r\n" * 90),
]


@pytest.fixture()
def archive(spark, tmp_path):
    frame = spark.createDataFrame([(*p, "n") for p in PAGES], "page_id long, url string, html string, n string")
    page_archives.write_page_archives(frame.repartition(3), str(tmp_path / "pages"))
    return str(tmp_path / "pages")


def test_pages_survive_and_copies_are_stored_once(spark, archive):
    got = {r.page_id: r for r in page_archives.read_page_archives(spark, archive).collect()}
    assert len(got) == len(PAGES)
    for page_id, _, html in PAGES:
        payload, r = (html or "").encode(), got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        copy = page_id in (1, None)
        assert (r.record_type, r.refers_to) == (("revisit", 2) if copy else ("response", None))
        assert r.payload == (None if copy else payload)
    assert got[1].target_uri == "http://a.io/é x%0D%0A" and got[3].target_uri is None


def test_rejected_payloads_are_not_read():
    """A filter on headers passes over payloads, even where they are cut off at the end."""
    row = {"record_id": "urn:a", "record_type": "response", "target_uri": "u", "content_type": "text/plain",
           "refers_to": None, "payload_digest": None, "payload_bytes": 4, "payload": b"abcd"}
    data = warc.record_bytes(row, "2026-01-01T00:00:00Z") + warc.record_bytes({**row, "record_id": "urn:b"}, "2026-01-01T00:00:00Z")

    class Counted(io.BytesIO):
        read_bytes = 0

        def read(self, n=-1):
            self.read_bytes += n
            return super().read(n)

    stream = Counted(data)
    found = list(warc.read_records(stream, [warc.EqualTo(("record_id",), "urn:b")]))
    assert [r["payload"] for r in found] == [b"abcd"] and stream.read_bytes == 4
    assert len(list(warc.read_records(gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(data))), []))) == 2
    with pytest.raises(ValueError, match="cut off"):
        list(warc.read_records(io.BytesIO(data[:-6]), []))


def test_filters_reach_the_source(spark, archive):
    warc.use_warc(spark)
    records = spark.read.format("warc").load(archive)
    for condition, n in (("record_type = 'revisit'", 2), ("target_uri in ('u', 'v')", 2), ("target_uri is null", 1),
                         ("record_id like 'urn:page:%' and payload_bytes = 999", 2), ("target_uri = 'u' or payload is null", 3)):
        assert records.where(condition).count() == n
    plan = records.where("record_type = 'revisit'")._jdf.queryExecution().executedPlan().toString()
    assert "Filter (" not in plan


def test_plain_archives_and_empty_tables(spark, archive, tmp_path):
    records = spark.read.format("warc").load(archive)
    records.write.format("warc").mode("append").option("compression", "none").save(str(tmp_path / "plain"))
    again = spark.read.format("warc").load(str(tmp_path / "plain"))
    digest = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    assert digest(again) == digest(records)
    page_archives.write_page_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert page_archives.read_page_archives(spark, str(tmp_path / "none")).count() == 0
