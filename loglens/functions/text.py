"""String and URL transforms used to turn raw log fields into report keys.

All are column expressions built from Spark's regex functions, so they stay
in generated code next to the scan. Null in gives null out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The search engine whose referrals carry search keywords; matched as a
# case-sensitive substring of the referrer host.
SEARCH_ENGINE = "google"

# The search term the report recognises: a q= parameter (also oq=, aq=, ...)
# whose value holds exactly one dot, not starting with a lower-case "u";
# group 1 is the term. The last match in the referrer wins.
SEARCH_KEYWORD_PATTERN = r"q=((?:[0-9A-Za-tv-z_][0-9A-Za-z_]*)?[.][0-9A-Za-z_]+)"

# Sentinel keys of the published reports.
MISSING_KEY = "null"
MALFORMED_KEY = "Error"
NO_KEYWORD_KEY = "NULL"


def unquote(value: Column) -> Column:
    """Delete one double quote at the very start and one at the very end."""
    return F.regexp_replace(value, F.lit(r'\A"|"\z'), F.lit(""))


def squeeze_whitespace(value: Column) -> Column:
    """Tab, CR and LF become spaces, space runs become one, ends trimmed."""
    return F.trim(F.regexp_replace(value, F.lit(r"[ \t\r\n]+"), F.lit(" ")))


def url_host(url: Column) -> Column:
    """Host of a URL by the report's rules.

    The host starts after the first ``//`` anywhere in the text, or at the
    start when there is none, and ends before the next ``/`` or ``:``.
    Without ``//`` a colon in the first position does not end it. Case is
    kept and ``?``, ``#`` and ``@`` are ordinary characters.
    """
    after_slashes = F.regexp_extract(url, r"//([^/:]*)", 1)
    from_start = F.regexp_extract(url, r"\A(:[^/]*|[^/:]*)", 1)
    return F.when(url.contains("//"), after_slashes).otherwise(from_start)


def referrer_host(referrer: Column) -> Column:
    """Host of a raw referrer: unquote, take the host, squeeze whitespace."""
    return squeeze_whitespace(url_host(unquote(referrer)))


def is_search_referral(host: Column, engine: str = SEARCH_ENGINE) -> Column:
    """True when the host contains the engine name (case-sensitive); null host is false."""
    return F.coalesce(host.contains(engine), F.lit(False))


def search_keyword(url: Column, pattern: str = SEARCH_KEYWORD_PATTERN) -> Column:
    """Group 1 of the last non-overlapping match of ``pattern``, or null."""
    return F.try_element_at(F.regexp_extract_all(url, F.lit(pattern), F.lit(1)), F.lit(-1))


def clean_report_key(value: Column) -> Column:
    """Delete every double quote and ASCII whitespace character (inner ones too)."""
    return F.regexp_replace(value, F.lit('[" \\t\\n\\x0B\\f\\r]'), F.lit(""))


def json_string_literal(value: Column) -> Column:
    """The value written as a JSON string literal (quotes, backslashes and controls escaped)."""
    wrapped = F.to_json(F.array(value))
    return F.when(value.isNotNull(), F.regexp_extract(wrapped, r"(?s)\A\[(.*)\]\z", 1))


def decode_json_string_literal(text: Column) -> Column:
    """Decode a JSON string literal; null unless the text is exactly one string literal."""
    # Possessive quantifiers keep the regex engine from recursing per character.
    is_literal = F.regexp_like(
        text, F.lit(r'\A"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"\z'))
    decoded = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    return F.when(is_literal, F.try_element_at(decoded, F.lit(1)))
