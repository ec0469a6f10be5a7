"""Escape URLs for WARC records and canonicalize them into SURT index keys."""

import re

import pyarrow as pa
from pyspark.sql import Column

from topupwatch.llm.words import make_text_udf

MISSING_URL = "about:blank"

_UNSAFE_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_URL_PATTERN = re.compile(
    r"([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^/?#:]*)(?::([0-9]*))?([^?#]*)(?:\?([^#]*))?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


def target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so that the URL cannot break a header or index line."""
    return _UNSAFE_CHAR_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", url or MISSING_URL
    )


def surt_key(url: str | None) -> str:
    """The reversed-host key: ``https://www.Example.com/a?y=2&x=1#top`` has ``com,example)/a?x=1&y=2``.

    Case, the scheme, credentials, ``www``, a default port, the order of parameters and the fragment do
    not count. The pages of a domain and its sub-domains thus sort together. Text without a host is its
    own key.
    """
    url = target_uri(url).lower()
    if not (match := _URL_PATTERN.match(url)):
        return url
    scheme, host, port, path, query = match.groups()
    if not re.fullmatch(r"[0-9.]+|\[.*\]", host):
        host = ",".join(reversed(host.removeprefix("www.").rstrip(".").split(".")))
    port = f":{port}" if port and port != _DEFAULT_PORTS.get(scheme) else ""
    query = f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    return f"{host}{port}){path or '/'}{query}"


def url_key(url: Column | str) -> Column:
    """Apply :func:`surt_key` to a URL column."""
    return make_text_udf(
        lambda urls: pa.array(map(surt_key, urls.to_pylist()), pa.string()), "string"
    )(url)
