"""Classify records: derive a project type from files and two industry divisions from text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions import files
from gleanery.functions.cues import matching_group_indices
from gleanery.functions.files import DEFAULT_FILE_KINDS, FileKinds
from gleanery.functions.labels import division_label, unlisted_label
from gleanery.functions.text import keyword_list
from gleanery.settings import ClassificationScheme, ClassificationRule
from gleanery.sizing import broadcast_if_small

# Fallback divisions when no rule matches: research if there are research files, else office work.
RESEARCH_DIVISION = "72"
OFFICE_DIVISION = "82"

_FILE_COUNTS = {
    "n_analysis": files.ANALYSIS_DATA,
    "n_primary": files.PRIMARY_DATA,
    "n_additional": files.ADDITIONAL_DATA,
}


def with_project_type(
    records: DataFrame, kinds: FileKinds = DEFAULT_FILE_KINDS
) -> DataFrame:
    """Add `type` and the counts of analysis, primary and additional files."""
    counts = {
        name: (
            F.size("_classes") - F.size(F.array_remove("_classes", file_class))
        ).cast("long")
        for name, file_class in _FILE_COUNTS.items()
    }
    return (
        records.withColumn("_classes", files.file_classes("files", kinds))
        .withColumns({"type": files.project_type("_classes"), **counts})
        .drop("_classes")
    )


def classifier_text(keywords: Column) -> Column:
    """Concatenate the full title, full description and keywords, space-separated and lowercased.

    A missing description still gets its separators, so a two-word cue can't match across it.
    """
    description = F.coalesce("description", F.lit(""))
    return F.lower(F.concat_ws(" ", "title", description, F.concat_ws(" ", keywords)))


def record_text() -> Column:
    """Build the classifier text for a record with an unparsed `keywords_raw` string."""
    return classifier_text(keyword_list("keywords_raw"))


def with_matched_rules(
    df: DataFrame, text: Column, rules: Sequence[ClassificationRule]
) -> DataFrame:
    """Add `matched_rules`: the ascending indices of the rules that have a cue in the text."""
    return (
        df.withColumn("_text", text)
        .withColumn(
            "matched_rules",
            matching_group_indices("_text", [rule.cues for rule in rules]),
        )
        .drop("_text")
    )


def fallback_code(project_type: Column) -> Column:
    """Return the default division for a project that matches no rule."""
    has_research_files = project_type.isin(files.QDA_PROJECT, files.QD_PROJECT)
    return F.when(has_research_files, RESEARCH_DIVISION).otherwise(OFFICE_DIVISION)


def with_division_codes(
    matched_df: DataFrame, rules: Sequence[ClassificationRule]
) -> DataFrame:
    """Add `primary_code`, `secondary_code` and `is_fallback` from `matched_rules` and `type`.

    Precedence depends only on rule order: the codes are the first two distinct matched divisions.
    """
    divisions = F.lit([rule.division for rule in rules]).cast("array<string>")
    codes = F.array_distinct(
        F.transform("matched_rules", lambda index: F.get(divisions, index))
    )
    first_code = F.get(divisions, F.get("matched_rules", 0))
    code_columns = {
        "primary_code": F.coalesce(first_code, fallback_code(F.col("type"))),
        "secondary_code": F.get(codes, 1),
        "is_fallback": F.size("matched_rules") == 0,
    }
    return matched_df.withColumns(code_columns).drop("matched_rules")


def classify_industry(
    records: DataFrame,
    rules: Sequence[ClassificationRule],
    kinds: FileKinds = DEFAULT_FILE_KINDS,
) -> DataFrame:
    """Add each record's type and division codes, without a shuffle."""
    typed_df = with_project_type(records, kinds)
    return with_division_codes(
        with_matched_rules(typed_df, record_text(), rules), rules
    )


def division_labels(divisions: DataFrame) -> DataFrame:
    """Add each division's full `label` to the taxonomy."""
    return divisions.withColumn("label", division_label("section", "division", "name"))


def with_division_label(
    df: DataFrame, code_col: str, label_col: str, divisions: DataFrame
) -> DataFrame:
    """Look up the label for `code_col`. Rows with unlisted codes are kept; null stays null."""
    labels = division_labels(divisions).selectExpr(
        f"division AS {code_col}", "label AS _label"
    )
    return (
        df.join(broadcast_if_small(labels), code_col, "left")
        .withColumn(label_col, F.coalesce("_label", unlisted_label(code_col)))
        .drop("_label")
    )


def label_industry(coded_df: DataFrame, divisions: DataFrame) -> DataFrame:
    """Add `primary_class` and `secondary_class`, the labels of the two division codes."""
    primary_df = with_division_label(
        coded_df, "primary_code", "primary_class", divisions
    )
    return with_division_label(
        primary_df, "secondary_code", "secondary_class", divisions
    )


def classify(records: DataFrame, scheme: ClassificationScheme) -> DataFrame:
    """Add each record's type, division codes and class labels."""
    return classify_matched(
        with_matched_rules(records, record_text(), scheme.rules), scheme
    )


def classify_matched(matched_df: DataFrame, scheme: ClassificationScheme) -> DataFrame:
    """Classify records from precomputed `matched_rules`, without reading their text columns."""
    coded_df = with_division_codes(
        with_project_type(matched_df, scheme.file_kinds), scheme.rules
    )
    return label_industry(coded_df, scheme.divisions)
