"""Tests for the built-in classification rules and taxonomy against hand-labelled cases."""

from gleanery.operators.catalog_rows import build_project_rows
from gleanery.operators.classify import classify, classify_industry
from gleanery.settings import ClassificationScheme, ClassificationRule
from tests.builders import make_record, collect_sorted, table

# (title, description, raw keywords, file name, expected primary code, expected secondary code)
CASES = [
    ("NVivo interview questionnaire", "", "", "a", "72", None),
    ("Hospital school interview", "", "", "a", "72", "85"),
    ("Music and health", "", "", "a.qdpx", "86", "90"),
    ("Agriculture", "", "", "a", "01", "90"),
    ("Journalism", "", "", "a", "58", "59"),
    ("Digital archive", "", "", "a", "63", "91"),
    ("Mathematics", "", "", "a", "72", None),
    ("Transport flaw", "", "", "a", "69", "93"),
    ("Open", "data", "", "a", "63", None),
    ("Open", None, "data", "a", "82", None),
    ("x", "", "Social  Work", "a", "88", None),
    ("social\nwork", "", "", "a", "82", None),
    ("social\rwork", "", "", "a", "88", None),
    ("ATLAS.ti", "", "", "a", "72", None),
    ("atlas-ti", "", "", "a", "82", None),
    ("xyz", "", "", "a.qdpx", "72", None),
    ("xyz", "", "", "a.pdf", "72", None),
    ("xyz", "", "", None, "82", None),
]


def test_rules_apply_in_priority_order_and_match_substrings(spark, scheme):
    records = [
        make_record(
            record_id,
            title=title,
            description=description,
            keywords_raw=keywords,
            files=[file_name],
        )
        for record_id, (title, description, keywords, file_name, _, _) in enumerate(
            CASES
        )
    ]
    classified_df = classify_industry(
        table(spark, "staged_records", records), scheme.rules
    )
    assert collect_sorted(
        classified_df, "record_id", "primary_code", "secondary_code"
    ) == [(record_id, *case[-2:]) for record_id, case in enumerate(CASES)]


def test_classification_uses_untruncated_text(spark, scheme):
    long_record = make_record(1, title="😀" * 501, description="x" * 60_000 + " school")
    projects_df = build_project_rows(
        table(spark, "staged_records", [long_record]), scheme
    )
    assert collect_sorted(projects_df, "title", "description", "primary_class") == [
        ("😀" * 500, "x" * 1000, "Sec P / Div 85 - Education")
    ]


def test_code_missing_from_taxonomy_is_labelled_unknown(spark, scheme):
    custom_scheme = ClassificationScheme(
        (ClassificationRule(1, "1", ("title",)),), scheme.divisions
    )
    classified_df = classify(
        table(spark, "staged_records", [make_record(1)]), custom_scheme
    )
    assert collect_sorted(classified_df, "primary_class", "secondary_class") == [
        ("Div 1 - Unknown", None)
    ]


def test_uses_fallback_code_when_rules_are_empty(spark):
    classified_df = classify_industry(
        table(spark, "staged_records", [make_record(1)]), ()
    )
    assert collect_sorted(classified_df, "primary_code", "is_fallback") == [
        ("82", True)
    ]
