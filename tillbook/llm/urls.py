"""URL parsing and canonicalization."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|mc_[ce]id|ref)(=|$)"


def extract_host(url: Column | str) -> Column:
    """Return the text after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased, or empty if absent."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column | str) -> Column:
    """Return the unmodified text after the host up to ``?`` or ``#``, or empty if absent."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, default port, ``www.``, fragment, tracking parameters, trailing slash and index file.
    The path is percent-decoded, dot segments are resolved, and query parameters are sorted.
    """
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443)?)?$", "")

    raw_path = extract_path(url)
    decoded_path = F.coalesce(
        F.try_url_decode(F.replace(raw_path, F.lit("+"), F.lit("%2B"))), raw_path
    )
    segments = F.aggregate(
        F.split(F.regexp_replace(decoded_path, r"/index\.(html?|php)$", ""), "/"),
        F.array().cast("array<string>"),
        lambda acc, segment: F.when(
            segment == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        )
        .when(segment.isin("", "."), acc)
        .otherwise(F.array_append(acc, segment)),
    )

    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    return F.when(
        host != "",
        F.concat_ws(
            "?", F.concat(host, F.lit("/"), F.array_join(segments, "/")), query
        ),
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))
