"""Tests the as-of join against a brute-force scan, and HTTP validators and header merging on handwritten cases."""

import random
from datetime import datetime, timedelta

from pyspark.sql.functions import col

from tests.llm import support
from tripledger.llm.revisits import HEADERS_SCHEMA, resolve_revisits
from tripledger.llm.urls import canonical_url

RECORDS_SCHEMA = (
    "record_id string, warc_type string, target_uri string, warc_date timestamp_ntz, http_status int, "
    f"http_headers {HEADERS_SCHEMA}, payload binary"
)


def timestamp_at(minute):
    return None if minute is None else datetime(2024, 1, 1) + timedelta(minutes=minute)


def make_response(record_id, page, minute, headers=(), status=200, payload=b"body"):
    return (
        record_id,
        "response",
        page and f"http://example.org/{page}",
        timestamp_at(minute),
        status,
        headers,
        payload,
    )


def make_revisit(record_id, page, minute, headers=()):
    return (
        record_id,
        "revisit",
        page and f"<HTTP://Example.org:80/{page}#top>",
        timestamp_at(minute),
        304,
        headers,
        None,
    )


def collect_resolved_revisits(spark, records):
    return {
        row.record_id: row
        for row in resolve_revisits(
            spark.createDataFrame(records, RECORDS_SCHEMA)
        ).collect()
    }


def test_canonicalizes_urls(spark):
    cases = {
        " <HTTPS://Me@WWW.Example.org:443> ": "https://Me@www.example.org/",
        "http://example.org:443/A/./b/../%7ec%2f%zz/?#x": "http://example.org:443/A/~c%2F%zz/",
        "http://example.org/../a/b/..": "http://example.org/a/",
        "http://example.org?z=2&utm_source=x&&a=1&z=1": "http://example.org/?a=1&z=2&z=1",
        "http://example.org/a#b?c": "http://example.org/a",
        "example.org/a": None,
        "": None,
        None: None,
    }
    urls = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls.select("url", canonical_url(col("url"))).collect()) == cases


def test_resolves_skewed_url_spanning_multiple_partitions(spark, as_if_large):
    rng = random.Random(4)
    pages = ["hot"] * 5 + [*"abcxyz"]
    visits = [
        (f"{n:03}", rng.choice(pages), rng.randrange(200), rng.random() < 0.05)
        for n in range(900)
    ]
    records = [
        (
            make_response(*visit, payload=visit[0].encode())
            if has_body
            else make_revisit(*visit)
        )
        for *visit, has_body in visits
    ]
    rows = collect_resolved_revisits(spark, records)
    assert len(rows) == sum(not is_response for *_, is_response in visits)
    for record_id, page, minute, is_response in visits:
        if not is_response:
            candidates = [
                (ts, other_id)
                for other_id, url, ts, has_body in visits
                if has_body and url == page and ts < minute
            ]
            source_id = max(candidates)[1] if candidates else None
            assert (rows[record_id].refers_to, rows[record_id].payload) == (
                source_id,
                source_id and source_id.encode(),
            )


def test_validators_determine_response_reuse(spark):
    etag = ("ETag", '"1"')
    other_etag = ("etag", '"2"')
    date, other_date = (
        ("Last-Modified", f"Mon, 01 Jan 2024 0{hour}:00:00 GMT") for hour in (1, 2)
    )
    cases = {
        "weak": ([etag], [("ETAG", ' W/"1"')], "validated"),
        "tag-first": ([etag, date], [other_etag, date], "validator_mismatch"),
        "tag-suffices": ([etag, date], [etag, other_date], "validated"),
        "date": ([date], [etag, date], "validated"),
        "other-date": ([date], [other_date], "validator_mismatch"),
        "unknown-tag": (None, [etag], "validator_mismatch"),
        "none": ([etag], None, "unvalidated"),
    }
    records = [
        make_response("full", page, 1, stored_headers)
        for page, (stored_headers, _, _) in cases.items()
    ]
    records += [
        make_revisit(page, page, 2, new_headers)
        for page, (_, new_headers, _) in cases.items()
    ]
    assert {
        record_id: (row.resolution, row.payload)
        for record_id, row in collect_resolved_revisits(spark, records).items()
    } == {
        page: (resolution, None if resolution == "validator_mismatch" else b"body")
        for page, (*_, resolution) in cases.items()
    }


def test_only_permitted_headers_are_merged(spark):
    stored_headers = [
        ("Content-Length", "4"),
        ("Date", "old"),
        ("Link", "a"),
        ("Link", "b"),
        ("Content-Encoding", "gzip"),
    ]
    new_headers = [
        ("content-length", "0"),
        ("date", "new"),
        ("Link", "c"),
        ("Link", "d"),
        ("Age", None),
        None,
    ]
    new_headers += [
        ("Connection", "close, X-Hop"),
        ("X-Hop", "1"),
        ("Transfer-Encoding", "chunked"),
        ("Vary", "*"),
    ]
    row = collect_resolved_revisits(
        spark,
        [
            make_response("full", "a", 1, stored_headers),
            make_revisit("again", "a", 2, new_headers),
        ],
    )["again"]
    assert list(map(tuple, row.http_headers)) == [
        stored_headers[0],
        stored_headers[4],
        *new_headers[1:4],
        ("Vary", "*"),
    ]
    assert (row.canonical_url, row.refers_to_date) == (
        "http://example.org/a",
        timestamp_at(1),
    )


def test_handles_edge_case_records(spark):
    large_payload = bytes(3_000_000)
    records = [
        *[make_response(None, "a", 1, payload=large_payload)] * 2,
        *(
            make_response("unusable", "a", 2, status=status)
            for status in (206, 404, None)
        ),
        make_response("without payload", "a", 3, payload=None),
        make_response("undated", "a", None),
        make_response("same instant", "a", 5),
        make_response("nowhere", None, 1),
        make_response("empty", "b", 1, payload=b""),
        (None,) * 7,
        *[make_revisit("twice", "a", 5)] * 2,
        make_revisit("of empty", "b", 5),
        make_revisit("undated", "a", None),
        make_revisit("nowhere", None, 5),
    ]
    result = resolve_revisits(
        support.with_colliding_columns(spark.createDataFrame(records, RECORDS_SCHEMA))
    )
    assert sorted(
        (row.record_id, row.resolution, row.payload) for row in result.collect()
    ) == [
        ("nowhere", "no_response", None),
        ("of empty", "unvalidated", b""),
        *[("twice", "unvalidated", large_payload)] * 2,
        ("undated", "no_response", None),
    ]
    support.assert_columns_preserved(result, [])


def test_handles_empty_input(spark):
    assert collect_resolved_revisits(spark, []) == {}
