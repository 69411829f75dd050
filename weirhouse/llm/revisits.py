"""Resolve "not modified" revisit records in a web archive to their original response content.

The as-of join runs on headers only. Bodies are shuffled once, at the end.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.joins import salt_hot_keys
from weirhouse.operators.ordered import assign_balanced_blocks, highest
from weirhouse.sinks.location import Workspace

# Headers that a 304 response may update on a stored response (RFC 9110, section 15.4.5).
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_URL_PATTERN = (
    r"(?i)^(?:https?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#]*?)\.?(?::80|:443)?"
    r"(/[^?#]*)?(?:\?([^#]*))?(?:#|$)"
)
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_\w*|fbclid|gclid)?(=|$)"


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the HTTP(S) scheme, user info, ``www.``, default port, fragment and tracking parameters,
    lowercases the host and sorts the remaining query parameters.
    """
    host, path, query = (
        F.regexp_extract(F.trim(url), _URL_PATTERN, group) for group in (1, 2, 3)
    )
    params = F.filter(
        F.split(query, "&"), lambda param: ~param.rlike(_TRACKING_PARAMETER_PATTERN)
    )
    sorted_query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    base_url = F.concat(F.lower(host), F.when(path == "", "/").otherwise(path))
    return F.when(host != "", F.concat_ws("?", base_url, sorted_query))


def resolve_revisits(
    records: DataFrame,
    workspace: Workspace,
    permitted_headers: Sequence[str] = PERMITTED_HEADERS,
) -> DataFrame:
    """Return one row per "not modified" record in ``records`` (``warc.WARC_RECORD_SCHEMA``).

    These are revisits with that profile, and revisits or responses with status 304. Each is matched
    to the latest strictly earlier full response for its canonical URL: status 200, with a body, and
    not truncated. Timestamp ties go to the higher ``record_id``. The ``outcome`` is one of:

    - ``resolved``: the ETags match, weak or strong, or ``Last-Modified`` matches when an ETag is
      missing. The row gets the response's ``body`` and ``headers``, with the revisit's permitted
      headers overriding those of the same name.
    - ``changed``: the validators differ, so the referenced version is not in the archive.
    - ``unverified``: the records have no validator in common.
    - ``no_response``: there is no such response, or the URL or timestamp is null.

    Unresolved rows have null headers and bodies. Duplicate revisits each produce a row, while
    responses are deduplicated. Null headers are treated as empty, and an empty body is valid. Extra
    columns are ignored, and empty input returns no rows.
    """
    record_type = F.lower("record_type")
    status = F.col("status")
    has_full_body = F.isnotnull("body") & ~F.coalesce("truncated", F.lit(False))
    is_full = F.coalesce(
        (record_type == "response") & (status == 200) & has_full_body, F.lit(False)
    )
    matches_profile = (record_type == "revisit") & F.col("profile").contains(
        "server-not-modified"
    )
    is_not_modified = matches_profile | (
        record_type.isin("revisit", "response") & (status == 304)
    )
    content_hash = F.xxhash64("url", "fetched_at", "headers", "body")
    capture_key = F.unhex(F.md5(F.concat_ws(" ", "record_id", content_hash)))
    headers = _lowercase_header_names(F.col("headers"))
    header_updates = F.filter(
        headers, lambda header: header["name"].isin(*permitted_headers)
    )

    timeline_df = records.filter(is_full | is_not_modified).select(
        canonical_url(F.col("url")).alias("canonical_url"),
        "record_id",
        "url",
        "fetched_at",
        is_full.alias("is_full"),
        capture_key.alias("capture"),
        F.regexp_replace(_get_header(headers, "etag"), "^W/", "").alias("etag"),
        _get_header(headers, "last-modified").alias("modified"),
        F.when(~is_full, header_updates).alias("updates"),
    )
    matched_df = workspace.materialize(
        _match_prior_records(workspace.materialize(timeline_df), workspace)
    )

    revisits_df = matched_df.filter("outcome = 'resolved'").withColumn(
        "capture", F.col("source.capture")
    )
    responses_df = records.filter(is_full).select(
        capture_key.alias("capture"), headers.alias("headers"), "body"
    )
    revisits_df, responses_df, join_keys = salt_hot_keys(
        revisits_df, responses_df, ["capture"], ["record_id"]
    )
    resolved_df = revisits_df.join(
        responses_df.dropDuplicates(join_keys).hint("merge"), join_keys
    )
    retained_headers = F.filter(
        "headers", lambda header: ~F.array_contains("updates.name", header["name"])
    )
    return (
        resolved_df.withColumn("headers", F.concat(retained_headers, "updates"))
        .unionByName(
            matched_df.filter("outcome != 'resolved'"), allowMissingColumns=True
        )
        .select(
            "record_id",
            "url",
            "canonical_url",
            "fetched_at",
            "outcome",
            F.col("source.record_id").alias("response_id"),
            F.col("source.fetched_at").alias("response_fetched_at"),
            "headers",
            "body",
        )
    )


def _match_prior_records(timeline_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Match each revisit to its ``source`` response and determine the ``outcome``.

    The timeline is partitioned into equal-sized blocks, so a skewed URL is spread across tasks.
    Revisits sort first on timestamp ties, so they never match a response with the same timestamp.
    """
    has_keys = F.isnotnull("canonical_url") & F.isnotnull("fetched_at")
    order_by = ["fetched_at", "is_full", "record_id", "capture"]
    partitioned_df, blocks = assign_balanced_blocks(
        timeline_df.filter(has_keys), ["canonical_url"], order_by, workspace
    )
    metadata = F.struct("fetched_at", "record_id", "capture", "etag", "modified")
    response = F.when(F.col("is_full"), metadata)
    scanned_df = blocks.scan(partitioned_df, earlier={"source": highest(response)})
    combined_df = scanned_df.unionByName(
        timeline_df.filter(~has_keys), allowMissingColumns=True
    )

    validators_match = F.expr(
        "coalesce(etag = source.etag, modified = source.modified)"
    )
    outcome = (
        F.when(F.isnull("source"), "no_response")
        .when(validators_match, "resolved")
        .when(~validators_match, "changed")
        .otherwise("unverified")
    )
    columns = "record_id", "url", "canonical_url", "fetched_at", "updates", "source"
    return combined_df.filter("NOT is_full").select(*columns, outcome.alias("outcome"))


def _lowercase_header_names(headers: Column) -> Column:
    valid_headers = F.filter(
        F.coalesce(headers, F.array()), lambda header: header["name"].isNotNull()
    )
    return F.transform(
        valid_headers, lambda header: header.withField("name", F.lower(header["name"]))
    )


def _get_header(headers: Column, name: str) -> Column:
    first_match = F.get(F.filter(headers, lambda header: header["name"] == name), 0)
    return F.nullif(F.trim(first_match["value"]), F.lit(""))
