"""URL normalisation (RFC 3986, section 6.2)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    unhex,
    upper,
    when,
)

from tripledger.llm.tables import bind_once

_URL_PARTS_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)
_DEFAULT_PORT_PATTERN = r"^(http://.*):80$|^(https://.*):443$|^(.*):$"

# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"

# Hex codes of the unreserved characters (letters, digits and - . _ ~), which are safe to percent-decode.
_UNRESERVED_HEX_PATTERN = r"^(2[DE]|3[0-9]|4[1-9A-F]|5[0-9AF]|6[1-9A-F]|7[0-9AE])$"


def canonical_url(url: Column) -> Column:
    """Return the canonical form of an absolute URL, or null for any other input.

    Lowercases the scheme and host, and sorts query parameters by name. Removes surrounding angle brackets,
    default ports, dot segments, unnecessary percent-encoding, tracking parameters and the fragment. Preserves
    anything that may identify a different resource: the scheme, ``www``, path case, a trailing slash and the
    order of repeated parameters.
    """

    def normalise_url(trimmed_url: Column) -> Column:
        scheme, userinfo, host, path, query = (
            regexp_extract(trimmed_url, _URL_PARTS_PATTERN, group)
            for group in range(1, 6)
        )
        origin = regexp_replace(
            concat(lower(scheme), lit("://"), userinfo, lower(host)),
            _DEFAULT_PORT_PATTERN,
            "$1$2$3",
        )
        base_url = concat(
            origin, _remove_dot_segments(_normalise_percent_encoding(path))
        )
        query_string = regexp_replace(
            _normalise_query(_normalise_percent_encoding(query)), "(?s)^(?=.)", "?"
        )
        return when(host != "", concat(base_url, query_string))

    return bind_once(btrim(url, lit(" \t\r\n<>")), normalise_url)


def _normalise_percent_encoding(text: Column) -> Column:
    def normalise_escape(part: Column) -> Column:
        hex_code = upper(substring(part, 2, 2))
        suffix = substr(part, lit(4))
        normalised = when(
            hex_code.rlike(_UNRESERVED_HEX_PATTERN), unhex(hex_code).cast("string")
        ).otherwise(concat(lit("%"), hex_code))
        return when(
            part.rlike("^%[0-9A-Fa-f]{2}"), concat(normalised, suffix)
        ).otherwise(part)

    return concat_ws("", transform(split(text, "(?=%)"), normalise_escape))


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        next_path = when(segment == ".", acc).otherwise(concat(acc, lit("/"), segment))
        return when(segment == "..", regexp_replace(acc, "/[^/]*$", "")).otherwise(
            next_path
        )

    segments = split(substr(regexp_replace(path, r"(/\.\.?)$", "$1/"), lit(2)), "/")
    return aggregate(segments, lit(""), resolve_segment)


def _normalise_query(query: Column) -> Column:
    def with_sort_key(param: Column, index: Column) -> Column:
        return struct(
            substring_index(param, "=", 1).alias("name"),
            index.alias("place"),
            param.alias("text"),
        )

    params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    return concat_ws("&", sort_array(transform(params, with_sort_key)).text)
