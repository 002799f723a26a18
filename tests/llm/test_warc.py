"""Tests for reading and writing WARC files. All pages and corrupt archives are synthetic."""

import gzip
import random

import pytest

from holdfast.llm import warc_format
from holdfast.llm.jobs import archive_pages
from holdfast.llm.warc import read_warc, write_warc
from holdfast.sources.tables import create_small_df
from tests.llm.support import LONG_TEXT, collect_by_key, with_conflicting_columns
from tests.support import read_parquet_output

PAGES_SCHEMA = "page_id bigint, url string, html string"
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n\x00😀"
EDGE_CASE_PAGES = [
    (9, "http://example.com/a b\r\nWARC-Type: x", WARC_LIKE_PAYLOAD),
    (3, None, WARC_LIKE_PAYLOAD),
    (3, None, WARC_LIKE_PAYLOAD),
    (4, "http://example.com/é", None),
    (-5, "", ""),
    (6, "http://example.com/long", LONG_TEXT),
    (None, "http://example.com/no-id", "<p>"),
]
EMPTY_DIGEST = "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def response(name: str, payload: bytes, **fields) -> list[bytes]:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": "2025-01-01T00:00:00Z",
    }
    headers |= {"WARC-Target-URI": name, "Content-Type": "application/http", **fields}
    return list(
        warc_format.serialize_segments(
            headers, warc_format.build_http_response(payload, 7), 20
        )
    )


def expected_warc_listing(pages):
    payloads = {
        page_id: (html or "").encode()
        for page_id, _, html in pages
        if page_id is not None
    }
    min_ids = {
        payload: page_id for page_id, payload in sorted(payloads.items(), reverse=True)
    }
    return {
        page_id: (
            page_id,
            len(payload),
            warc_format.payload_digest(payload),
            *type_and_ref,
            "ok",
        )
        for page_id, payload in payloads.items()
        for type_and_ref in [
            (
                ("response", None)
                if min_ids[payload] == page_id
                else ("revisit", min_ids[payload])
            )
        ]
    }


def test_job_lists_every_page(spark, medium_dir):
    pages = [
        tuple(row.values())
        for row in read_parquet_output(f"{medium_dir}/pages.parquet").to_pylist()
    ]
    assert collect_by_key(
        archive_pages(spark, medium_dir), key="page_id"
    ) == expected_warc_listing(pages)


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, tmp_path, as_if_large, pages):
    with_conflicting_columns(create_small_df(spark, pages, PAGES_SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert collect_by_key(
        archive_pages(spark, str(tmp_path)), key="page_id"
    ) == expected_warc_listing(pages)
    assert warc_format.payload_digest(b"") == EMPTY_DIGEST


def test_payloads_round_trip_with_tiny_segments_and_small_duplicates_remain_responses(
    spark, tmp_path
):
    archive_dir = tmp_path / "archives"
    write_warc(
        create_small_df(spark, EDGE_CASE_PAGES[:5], PAGES_SCHEMA),
        str(archive_dir),
        1000,
        segment_bytes=5,
        chunk_bytes=3,
    )
    actual = collect_by_key(read_warc(spark, str(archive_dir)), "payload", "page_id")
    assert actual == {
        page_id: (html or "").encode() for page_id, _, html in EDGE_CASE_PAGES[:5]
    }
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    )
    assert (
        decompressed.startswith(b"WARC/1.1\r\n")
        and decompressed.count(b"WARC-Segment-Total-Length") == 4
    )


def test_reassembles_out_of_order_segments_across_files_and_reports_corruption(
    spark, tmp_path
):
    payload = bytes(range(256))
    complete, missing_middle, missing_last, wrong_length = (
        response(name, payload) for name in ("whole", "gap", "endless", "short")
    )
    wrong_length[-1] = wrong_length[-1].replace(b"Total-Length: ", b"Total-Length: 1")
    wrong_digest = response(
        "forged", payload, **{"WARC-Payload-Digest": f"sha1:{EMPTY_DIGEST}"}
    )
    bad_framing = [
        record.replace(b"\r\n7\r\n", b"\r\n9\r\n")
        for record in response("garbled", payload)
    ]
    records = [
        *complete,
        *complete[3:6],
        *missing_middle[:2],
        *missing_middle[3:],
        *missing_last[:-1],
        *wrong_length,
        *wrong_digest,
        *bad_framing,
    ]
    random.Random(0).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(complete[0])[:-20])

    results = {
        url.rpartition("/")[2]: row
        for url, row in collect_by_key(
            read_warc(spark, str(tmp_path)), key="url"
        ).items()
    }
    assert results["whole"].payload == payload
    assert {name: row.status for name, row in results.items()} == {
        "whole": "ok",
        "gap": "missing_segments",
        "endless": "missing_segments",
        "short": "wrong_length",
        "forged": "wrong_digest",
        "garbled": "bad_framing",
        "cut.warc.gz": "bad_archive",
    }


def test_payload_excludes_chunk_extensions_and_trailers():
    headers = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
    assert (
        warc_format.extract_http_payload(
            headers + b"2;x=y\r\nab\r\nA\r\n0123456789\r\n0\r\nT: 1\r\n\r\n"
        )
        == b"ab0123456789"
    )
    assert (
        warc_format.extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n2\r\nab")
        == b"2\r\nab"
    )
    with pytest.raises(warc_format.MalformedError):
        warc_format.extract_http_payload(headers + b"2\r\nab\r\n")
