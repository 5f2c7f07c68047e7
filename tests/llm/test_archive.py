"""All pages and records, valid or corrupted, are synthetic test data."""

import gzip
import zlib
from base64 import b32encode
from hashlib import sha1

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import collect_sorted_rows
from tripmill.llm import queries, warc
from tripmill.llm.archive import Archive
from tripmill.sources import files
from tripmill.sources.datasets import create_literal_df

PAGE_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\nPage-ID: 1\r\n\r\n"


def make_warc_record(headers: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%scontent-length:  %d\r\n\r\n%s" % (headers, len(block), block)


def test_last_page_per_payload_is_response_and_others_are_revisits(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        WARC_LIKE_PAYLOAD,
        *["<p>hot</p>"] * 300,
        *EDGE_CASE_TEXTS[2:4],
    ]
    urls = [None, "http://a.org/\r\nPage-ID: 7", "http://a.org/é"]
    pages = [(page_id, urls[page_id % 3], html) for page_id, html in enumerate(htmls)]
    pages_df = create_literal_df(spark, pages, PAGE_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS head"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")

    payloads = [(html or "").encode() for html in htmls]
    last_page_ids = {payload: page_id for page_id, payload in enumerate(payloads)}
    assert collect_sorted_rows(
        queries.archived_pages(spark, str(tmp_path)).drop("target_uri")
    ) == [
        (page_id, len(payload), b32encode(sha1(payload).digest()).decode())
        + (
            ("response", None)
            if last_page_ids[payload] == page_id
            else ("revisit", last_page_ids[payload])
        )
        for page_id, payload in enumerate(payloads)
    ]


def test_round_trip_is_lossless_and_payloads_are_deduplicated(spark, tmp_path):
    body = bytes(range(256))
    http_record_headers = b"Content-Type: application/http\r\nX-Odd:\t\xff \r\n"
    originals = [
        make_warc_record(b"WARC-Type: warcinfo\r\n", b""),
        make_warc_record(b"WARC-Type: resource\r\n", body),
        *[make_warc_record(http_record_headers, b"HTTP/1.0 200 OK\nA: b\n\n" + body)]
        * 2,
    ]
    (tmp_path / "in").mkdir()
    members = (gzip.compress(original + b"\r\n\r\n") for original in originals)
    (tmp_path / "in/crawl.warc.gz").write_bytes(b"".join(members))

    archive = Archive(spark, f"{tmp_path}/archive")
    archive.store(warc.read_warc_files(spark, f"{tmp_path}/in"))
    stored_payloads = pq.read_table(f"{tmp_path}/archive/payloads")[
        "payload"
    ].to_pylist()
    assert sorted(stored_payloads) == [b"", body]
    sorted_df = archive.records().repartition(1).sortWithinPartitions("record_key")
    warc.write_warc_files(sorted_df, f"{tmp_path}/out")
    (output_file,) = (tmp_path / "out").glob("part-*")
    assert gzip.decompress(output_file.read_bytes()) == b"\r\n\r\n".join(
        [*originals, b""]
    )


def test_incremental_store_adds_only_new_payloads_after_interruption(
    spark, tmp_path, monkeypatch
):
    def make_crawl(*pages):
        return warc.response_records(create_literal_df(spark, pages, PAGE_SCHEMA))

    def raise_interrupted(*_):
        raise InterruptedError

    first_crawl = make_crawl((1, "http://a", "same"), (2, "http://b", "old"))
    second_crawl = make_crawl(
        (3, "http://a", "same"), (4, "http://b", "new"), (5, "http://c", "new")
    )
    archive = Archive(spark, str(tmp_path))
    archive.store(first_crawl)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_new_text", raise_interrupted)
        archive.store(second_crawl)
    assert collect_sorted_rows(archive.records(), "record_key") == [(1,), (2,)]

    archive.store(second_crawl)
    expected = zip(
        collect_sorted_rows(first_crawl.union(second_crawl)), [3, 2, 3, 5, 5]
    )
    assert collect_sorted_rows(archive.records()) == [
        (*row, canonical_key) for row, canonical_key in expected
    ]
    committed_dirs = [
        tmp_path / "payloads" / marker.name
        for marker in tmp_path.glob("complete/crawl-*")
    ]
    stored_payloads = [
        row["payload"]
        for path in committed_dirs
        for row in pq.read_table(path).to_pylist()
    ]
    assert sorted(stored_payloads) == [b"new", b"old", b"same"]


@pytest.mark.parametrize("gzipped", [True, False])
def test_warc_files_round_trip_and_records_decompress_independently(
    spark, tmp_path, gzipped
):
    html_expr = (
        "repeat('é', element_at(array(NULL, 5, 9000000, 70000), int(id) + 1)) AS html"
    )
    pages_df = spark.range(4, numPartitions=1).selectExpr(
        "id AS page_id", "'http://a' AS url", html_expr
    )
    records_df = warc.response_records(pages_df)
    warc.write_warc_files(records_df, f"{tmp_path}/out", gzipped)
    expected = [row[1:] for row in records_df.collect()]
    result_df = warc.read_warc_files(spark, f"{tmp_path}/out")
    assert [row[1:] for row in result_df.collect()] == expected
    if gzipped:
        remaining = next(tmp_path.glob("out/part-*")).read_bytes()
        members = []
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
        expected_members = [head + payload + b"\r\n\r\n" for head, payload in expected]
        assert list(filter(None, members)) == expected_members


def test_response_records_are_well_formed(spark):
    pages_df = create_literal_df(
        spark, [(None, None, None), (2, "http://é", WARC_LIKE_PAYLOAD)], PAGE_SCHEMA
    )
    records = collect_sorted_rows(warc.response_records(pages_df), "head", "payload")
    content = b"".join(head + payload + b"\r\n\r\n" for head, payload in records)
    assert list(warc.parse_records(content)) == records
    with pytest.raises(ValueError, match="doesn't end"):
        list(warc.parse_records(content[:-6]))


def test_detects_corrupted_payload(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.store(
        warc.response_records(
            create_literal_df(spark, [(1, "http://a", "sound")], PAGE_SCHEMA)
        )
    )
    for path in tmp_path.glob("payloads/*/*.parquet"):
        table = pq.read_table(path)
        corrupted = pa.array([b"wrong"] * len(table), pa.binary())
        pq.write_table(
            table.set_column(1, "payload", corrupted), path.with_stem(f"{path.stem}-2")
        )
    with pytest.raises(Exception, match="damaged payload"):
        archive.records().collect()


def test_uncommitted_archive_raises_but_empty_archive_is_readable(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        archive.records()
    archive.store(warc.response_records(create_literal_df(spark, [], PAGE_SCHEMA)))
    assert archive.records().isEmpty()
