"""Column expressions for free text: markup, tokens, keywords, slugs and bot challenge pages."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrases that identify a bot challenge page served instead of an API reply.
CHALLENGE_MARKERS = (
    "are you a robot",
    "not a robot",
    "making sure you're not a bot",
    "captcha",
    "altcha",
)

UNKNOWN_PERSON = "Unknown"
SLUG_LENGTH = 30

# Unicode whitespace; Java's \s matches only ASCII whitespace.
_WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x85\p{Z}"
_SEPARATORS = ",;|"
_TRIMMED_KEYWORD_PATTERN = rf"[^{_SEPARATORS}{_WHITESPACE_CHARS}](?:[^{_SEPARATORS}]*[^{_SEPARATORS}{_WHITESPACE_CHARS}])?"

# Listing a-z first avoids a Unicode category lookup for most characters.
_TOKEN_PATTERN = r"[a-z\p{L}\p{N}]+"

# The second alternative captures a trailing unclosed tag in one match, and the replacement
# restores it. Without it, text with many '<' would be rescanned to the end from each one.
_HTML_TAG_PATTERN = r"<[^>]++>|(<[^>]*+\z)"


def is_filled(text: Column | str) -> Column:
    """Check that the text is neither null nor empty; never returns null."""
    column = F.col(text) if isinstance(text, str) else text
    return column.isNotNull() & (column != "")


def default_if_empty(text: Column | str, default: str | None) -> Column:
    """Return the text, or `default` if it is null or empty."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))


def is_known_person(name: Column | str) -> Column:
    """Check that a contributor's name is not null, empty or the `UNKNOWN_PERSON` placeholder."""
    return ~F.coalesce(name, F.lit("")).isin("", UNKNOWN_PERSON)


def has_challenge_marker(body: Column | str) -> Column:
    """Check whether the body contains a bot challenge phrase, ignoring case; false for null."""
    lower_body = F.lower(F.coalesce(body, F.lit("")))
    return reduce(or_, (lower_body.contains(marker) for marker in CHALLENGE_MARKERS))


def without_tags(html: Column | str) -> Column:
    """Strip every non-empty `<...>` tag without inserting spaces or decoding entities."""
    return F.regexp_replace(html, _HTML_TAG_PATTERN, "$1")


def tokens(text: Column | str) -> Column:
    """Tokenize the lowercased text into runs of Unicode letters and digits, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN_PATTERN), 0)


def keyword_list(raw: Column | str) -> Column:
    """Split on `,`, `;` and `|` into trimmed, lowercase keywords, replacing spaces with hyphens.

    Order and duplicates are preserved; null input returns an empty array.
    """
    keywords = F.regexp_extract_all(
        F.lower(F.coalesce(raw, F.lit(""))), F.lit(_TRIMMED_KEYWORD_PATTERN), 0
    )
    return F.transform(
        keywords,
        lambda keyword: F.regexp_replace(keyword, f"[{_WHITESPACE_CHARS}]+", "-"),
    )


def keyword_count(raw: Column | str) -> Column:
    """Return the length of `keyword_list` without building the array."""
    return F.regexp_count(F.coalesce(raw, F.lit("")), F.lit(_TRIMMED_KEYWORD_PATTERN))


def project_folder(repository_id: Column | str, title: Column | str) -> Column:
    """Build a project's download folder name from its repository id and title slug. Not unique."""
    slug = F.regexp_replace(
        F.lower(F.substring(title, 1, SLUG_LENGTH)), "[^a-z0-9]", "_"
    )
    return F.concat_ws("_", F.lit("project"), repository_id, slug)


def doi_key(doi: Column | str) -> Column:
    """Normalize a DOI for matching across mirrors: lowercase, no `doi:` prefix, null if empty."""
    return default_if_empty(F.regexp_replace(F.lower(doi), r"\Adoi:", ""), None)
