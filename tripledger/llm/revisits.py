"""Resolve the "not modified" revisit records in a web archive to their original content.

A crawler that receives HTTP 304 stores a revisit record without a payload (WARC 1.1, section 6.7.3). Like an HTTP
cache (RFC 9111, sections 3.2 and 4.3.4), this module looks up the stored response, checks it against the 304's
validators and updates its headers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    get,
    last,
    lit,
    lower,
    regexp_replace,
    sha2,
    spark_partition_id,
    split,
    struct,
    trim,
    unhex,
    when,
    xxhash64,
)

from tripledger.llm.tables import PassthroughColumns, bind_once, stage_to_storage
from tripledger.llm.urls import canonical_url
from tripledger.sources.scratch import temp_dir

HEADERS_SCHEMA = "array<struct<name: string, value: string>>"

# A 304 must not update hop-by-hop headers or headers that describe the stored payload.
_HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
_PAYLOAD_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

# Revisits sort first on equal timestamps, because a matching response must be strictly earlier.
_TIMELINE_COLUMNS = ["url_key", "time", "is_response", "record_id", "version"]


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit, with its resolved ``payload`` and merged ``http_headers``.

    Input columns are ``record_id``, ``warc_type``, ``target_uri``, ``warc_date`` (a timestamp), ``http_status``,
    ``http_headers`` (name/value pairs) and ``payload``. A not-modified revisit has type ``revisit`` and status 304.
    It ``refers_to`` the latest strictly earlier ``response`` with status 200, a payload and the same
    ``canonical_url``, captured at ``refers_to_date``. Its ``resolution`` is one of:

    - ``validated``: the ETags match under weak comparison or, if either is missing, the Last-Modified dates match.
    - ``unvalidated``: the revisit has no validator, so the match relies on timestamp order alone.
    - ``validator_mismatch``: the revisit has a validator that the response does not match.
    - ``no_response``: no response qualifies, or the revisit lacks a date or an absolute URL.

    In the last two cases the headers are unchanged and the payload is null. Otherwise the revisit's headers
    overwrite stored headers of the same name, except for hop-by-hop and payload headers.

    Only narrow rows are sorted, range-partitioned over the whole timeline, so any amount of URL skew is tolerated.

    Timestamp ties between responses are broken by highest id, then by hash. Duplicate responses count once, while
    duplicate revisits each produce a row. Null headers are treated as absent. An empty payload is valid, but a null
    one is not. Records with a null type or status are ignored. Other columns pass through unless an output column
    has the same name. Input without revisits returns an empty DataFrame.
    """
    passthrough = PassthroughColumns(records_df)
    df = _add_working_columns(passthrough)
    revisits_df = df.filter("is_revisit")
    responses_df = df.filter("is_response")
    with temp_dir(records_df.sparkSession) as staging_dir:
        events_df = df.filter(
            "(is_revisit OR is_response) AND url IS NOT NULL AND time IS NOT NULL"
        ).select(_TIMELINE_COLUMNS)
        events_df = stage_to_storage(events_df, staging_dir)
        matches_df = stage_to_storage(_as_of_join_responses(events_df, staging_dir))
        duplicates_df = (
            events_df.filter("is_response")
            .groupBy("url_key", "version")
            .count()
            .filter("count > 1")
        )
        has_duplicates = not duplicates_df.isEmpty()

    stored_response = struct(
        "record_id", "time", "headers", passthrough["payload"].alias("payload")
    )
    contents_df = responses_df.select(
        "url_key", col("version").alias("source"), stored_response.alias("stored")
    )
    if has_duplicates:
        contents_df = stage_to_storage(
            contents_df.dropDuplicates(["url_key", "source"])
        )
    joined_df = (
        revisits_df.join(matches_df, ["url_key", "time"], "left")
        .join(contents_df, ["url_key", "source"], "left")
        .withColumn("resolution", _resolution_status(col("stored"), col("headers")))
    )
    is_resolved = col("resolution").isin("validated", "unvalidated")
    stored_response = col("stored")
    return passthrough.restore(
        joined_df,
        http_headers=when(
            is_resolved, _merge_headers(stored_response.headers, col("headers"))
        ).otherwise(col("headers")),
        payload=when(is_resolved, stored_response.payload),
        canonical_url=col("url"),
        resolution=col("resolution"),
        refers_to=stored_response.record_id,
        refers_to_date=stored_response.time,
    )


def _add_working_columns(passthrough: PassthroughColumns) -> DataFrame:
    """Add the working columns. ``version`` distinguishes responses for the same URL, even if they share an id."""
    warc_type = lower(passthrough["warc_type"])
    status = passthrough["http_status"]
    record_id = passthrough["record_id"]
    warc_date = passthrough["warc_date"]
    payload = passthrough["payload"]
    headers = coalesce(
        passthrough["http_headers"].cast(HEADERS_SCHEMA), array().cast(HEADERS_SCHEMA)
    )
    headers = F.filter(
        headers, lambda header: header["name"].isNotNull() & header["value"].isNotNull()
    )
    # The generator stops the optimiser from inlining the URL expression into every join condition.
    df = passthrough.rows.withColumn(
        "url", explode(array(canonical_url(passthrough["target_uri"])))
    )
    return df.withColumns(
        {
            "url_key": unhex(sha2(coalesce("url", lit("")), 256)),
            "record_id": record_id,
            "time": warc_date,
            "headers": headers,
            "is_revisit": (warc_type == "revisit") & (status == 304),
            "is_response": (warc_type == "response")
            & (status == 200)
            & payload.isNotNull(),
            "version": xxhash64(
                record_id, warc_date, passthrough["http_headers"], payload
            ),
        }
    )


def _as_of_join_responses(events_df: DataFrame, staging_dir: str) -> DataFrame:
    """As-of join each revisit's ``url_key`` and ``time`` to the latest earlier response version, as ``source``."""
    # Range boundaries are sampled. Materializing keeps them stable across both reads below and any retries.
    events_df = stage_to_storage(
        events_df.repartitionByRange(*_TIMELINE_COLUMNS).withColumn(
            "slice", spark_partition_id()
        ),
        staging_dir,
    )

    # One row per partition: the last response in any preceding partition, regardless of URL.
    response = when(col("is_response"), struct(*_TIMELINE_COLUMNS))
    preceding_window = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_forward_df = (
        events_df.groupBy("slice")
        .agg(F.max(response).alias("last"))
        .select("slice", F.max("last").over(preceding_window).alias("last"))
        .selectExpr("slice", "last.url_key", "last.version AS handed_on")
    )

    running_window = (
        Window.partitionBy("slice", "url_key")
        .orderBy(*_TIMELINE_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_in_partition = last(
        when(col("is_response"), col("version")), ignorenulls=True
    ).over(running_window)
    return (
        events_df.join(broadcast(carry_forward_df), ["slice", "url_key"], "left")
        .withColumn("source", coalesce(latest_in_partition, "handed_on"))
        .filter("NOT is_response AND source IS NOT NULL")
        .select("url_key", "time", "source")
        .distinct()
    )


def _resolution_status(stored_response: Column, revisit_headers: Column) -> Column:
    def get_etag(headers: Column) -> Column:
        return regexp_replace(_get_header(headers, "etag"), "^W/", "")

    etag = get_etag(revisit_headers)
    last_modified = _get_header(revisit_headers, "last-modified")
    is_match = coalesce(
        etag == get_etag(stored_response.headers),
        last_modified == _get_header(stored_response.headers, "last-modified"),
    )
    return (
        when(stored_response.isNull(), "no_response")
        .when(etag.isNull() & last_modified.isNull(), "unvalidated")
        .when(is_match, "validated")
        .otherwise("validator_mismatch")
    )


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Upsert the eligible revisit headers by name, returning the unchanged stored headers followed by the updates."""
    connection = concat_ws(
        ",",
        F.filter(revisit_headers, lambda header: _name(header) == "connection")[
            "value"
        ],
    )
    excluded_names = concat(
        lit([*_HOP_BY_HOP_HEADERS, *_PAYLOAD_HEADERS]),
        split(lower(connection), r"[\s,]+"),
    )
    updates = bind_once(
        excluded_names,
        lambda names: F.filter(
            revisit_headers, lambda header: ~array_contains(names, _name(header))
        ),
    )

    def upsert_headers(new_headers: Column) -> Column:
        return concat(
            F.filter(
                stored_headers,
                lambda old: ~exists(new_headers, lambda new: _name(new) == _name(old)),
            ),
            new_headers,
        )

    return bind_once(updates, upsert_headers)


def _get_header(headers: Column, name: str) -> Column:
    return trim(
        get(F.filter(headers, lambda header: _name(header) == name), 0)["value"]
    )


def _name(header: Column) -> Column:
    return lower(trim(header["name"]))
