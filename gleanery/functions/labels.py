"""Column expressions that format industry class labels for tables and charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHORT_NAME_LENGTH = 28
SHORT_LABEL_LENGTH = 32

_CODE_AND_NAME_PATTERN = r"Div (\p{Nd}+) - ([^\n]+)"


def division_label(
    section: Column | str, code: Column | str, name: Column | str
) -> Column:
    """Format a taxonomy division as `Sec {section} / Div {code} - {name}`."""
    return F.concat(F.lit("Sec "), section, F.lit(" / Div "), code, F.lit(" - "), name)


def unlisted_label(code: Column | str) -> Column:
    """Format a code missing from the taxonomy as `Div {code} - Unknown`; null for a null code."""
    return F.concat(F.lit("Div "), code, F.lit(" - Unknown"))


def short_label(label: Column | str) -> Column:
    """Abbreviate a label for a chart axis as `D{code}: ` followed by the truncated name.

    Labels in any other format are simply truncated.
    """
    code = F.regexp_extract(label, _CODE_AND_NAME_PATTERN, 1)
    name = F.substring(
        F.regexp_extract(label, _CODE_AND_NAME_PATTERN, 2), 1, SHORT_NAME_LENGTH
    )
    return F.when(code != "", F.concat(F.lit("D"), code, F.lit(": "), name)).otherwise(
        F.substring(label, 1, SHORT_LABEL_LENGTH)
    )
