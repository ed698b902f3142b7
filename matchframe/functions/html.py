"""HTML text extraction as JVM column expressions (regular expressions plus Commons Text decoding).

Pages are flat listing or article markup; these helpers remove script and
style content, cut elements by tag and class token, strip tags, decode
entities and resolve links - all without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCRIPT_STYLE = r"(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>"
WS_TRIM = r"^\s+|\s+$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def without_scripts(html) -> Column:
    """The page with script and style elements (and their content) removed."""
    return F.regexp_replace(_col(html), SCRIPT_STYLE, " ")


def class_attr(token: str) -> str:
    """Regex fragment for a class attribute holding ``token`` as one of its class names."""
    return rf"""class\s*=\s*["'](?:[^"']*\s)?{token}(?:\s[^"']*)?["']"""


def unescape(text) -> Column:
    """Decode HTML entities (named and numeric) with Apache Commons Text, in the JVM."""
    return F.call_function("reflect", F.lit("org.apache.commons.text.StringEscapeUtils"),
                           F.lit("unescapeHtml4"), _col(text))


def element_text(fragment) -> Column:
    """Text of a markup fragment: tags removed, entities decoded, surrounding white space trimmed."""
    stripped = F.regexp_replace(_col(fragment), r"<[^>]*>", "")
    return F.regexp_replace(unescape(stripped), WS_TRIM, "")


def href_of(tag) -> Column:
    """The href attribute value of a start tag (empty string when absent)."""
    return F.regexp_extract(_col(tag), r"""(?is)\bhref\s*=\s*["']([^"']*)["']""", 1)


def resolve_link(href, page_url) -> Column:
    """Resolve an href against the page URL's scheme and host."""
    h, u = _col(href), _col(page_url)
    scheme = F.try_parse_url(u, F.lit("PROTOCOL"))
    host = F.try_parse_url(u, F.lit("HOST"))
    base = F.concat(scheme, F.lit("://"), host)
    return (F.when(h.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), h)
            .when(h.startswith("//"), F.concat(scheme, F.lit(":"), h))
            .when(h.startswith("/"), F.concat(base, h))
            .otherwise(F.concat(base, F.lit("/"), h)))
