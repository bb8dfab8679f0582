"""Column functions over link URLs, all native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme plus authority at the start, or a query/fragment at the end.
_SCHEME_AUTHORITY_OR_TAIL = r"(?s)^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*|[?#].*\z"
# Last path segment, cut before its first ';' (path parameters).
_LAST_SEGMENT = r"([^/;]*)[^/]*\z"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_pdf_url(url) -> Column:
    """True when the URL contains '.pdf' anywhere, case-sensitively; NULL stays NULL."""
    return _c(url).contains(".pdf")


def escape_url(url) -> Column:
    """Request form of a URL: each space becomes '%20', nothing else changes."""
    return F.replace(_c(url), F.lit(" "), F.lit("%20"))


def url_file_name(url) -> Column:
    """Archive file name: the last path segment, ';params' cut, '%20' written '_'."""
    path = F.regexp_replace(escape_url(url), _SCHEME_AUTHORITY_OR_TAIL, "")
    return F.replace(F.regexp_extract(path, _LAST_SEGMENT, 1), F.lit("%20"), F.lit("_"))


def url_host(url) -> Column:
    """Lower-case host of an http(s) URL; NULL for other URLs."""
    u = _c(url)
    return F.when(u.startswith("http://") | u.startswith("https://"),
                  F.lower(F.regexp_extract(u, r"^[A-Za-z]+://([^/?#]*)", 1)))


def is_http_pdf_link(url) -> Column:
    u = _c(url)
    return is_pdf_url(u) & (u.startswith("http://") | u.startswith("https://"))
