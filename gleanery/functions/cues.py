"""Match the classifier's cues against a lowercased text column.

A cue is literal text in which `_` matches any single character except a line feed. Cues are
inlined as query literals, so each is a plain substring search. A wildcard cue's regex is compiled
once and only evaluated on text that contains the cue's longest literal segment.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WILDCARD = "_"


def matching_group_indices(column: str, cue_groups: Sequence[Iterable[str]]) -> Column:
    """Return the ascending 0-based indices of the groups with at least one matching cue."""
    indices_sql = "".join(
        f", if({' OR '.join(_cue_match_sql(column, cue) for cue in cues) or 'false'}, {index}, -1)"
        for index, cues in enumerate(cue_groups)
    )
    return F.expr(f"array_remove(array(-1{indices_sql}), -1)")


def matches_at_word_start(
    column: str, cues: Sequence[str], index_column: str
) -> Column:
    """Check whether the cue at the given index has a match not preceded by a letter or digit."""
    # Avoid lookbehind: Java's only sees half of the surrogate pair for letters outside the BMP.
    word_start = r"(?:\A|[^\p{L}\p{N}])"
    branches = " ".join(
        f"WHEN {index} THEN {column} RLIKE {_quote_sql_literal(word_start + _cue_to_regex(cue))}"
        for index, cue in enumerate(cues)
    )
    return F.expr(f"CASE {index_column} {branches} END") if cues else F.lit(False)


def _cue_match_sql(column: str, cue: str) -> str:
    contains_sql = (
        f"contains({column}, {_quote_sql_literal(max(cue.split(WILDCARD), key=len))})"
    )
    if WILDCARD not in cue:
        return contains_sql
    return (
        f"({contains_sql} AND {column} RLIKE {_quote_sql_literal(_cue_to_regex(cue))})"
    )


def _cue_to_regex(cue: str) -> str:
    return r"[^\n]".join(
        "".join(char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in literal)
        for literal in cue.split(WILDCARD)
    )


def _quote_sql_literal(text: str) -> str:
    """Quote text as a SQL string literal, also escaping `$` to prevent `${...}` substitution."""
    return "'" + "".join(rf"\u{ord(c):04x}" if c in "\\'$" else c for c in text) + "'"
