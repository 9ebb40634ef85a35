"""Test column expressions against explicit cases and Python reference results on random text."""

import os
import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gleanery.functions import cues, dates, files, labels, text
from gleanery.sources.tables import create_literal_table

batched_hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def text_batches(alphabet):
    return st.lists(
        st.text(alphabet, max_size=12), min_size=60, max_size=60, unique=True
    )


def evaluate_expression(spark, expression, values, value_type="string"):
    df = create_literal_table(
        spark, [(value,) for value in values], f"value {value_type}"
    )
    return [result for (result,) in df.select(expression(F.col("value"))).collect()]


def assert_expression_results(spark, expression, cases, value_type="string"):
    assert evaluate_expression(spark, expression, cases, value_type) == list(
        cases.values()
    )


def test_extension_and_class(spark):
    def extension_and_class(name):
        return F.struct(files.extension(name), files.file_class(files.extension(name)))

    cases = {
        "study.QDPX": ("qdpx", "ANALYSIS_DATA"),
        "notes.pdf": ("pdf", "PRIMARY_DATA"),
        "a.qdpx.zip": ("zip", "ADDITIONAL_DATA"),
        ".qdpx": ("", "ADDITIONAL_DATA"),
        ".hidden.txt": ("txt", "PRIMARY_DATA"),
        "trailing.": ("", "ADDITIONAL_DATA"),
        "v1.2/README": ("", "ADDITIONAL_DATA"),
        "x.pdf ": ("pdf ", "ADDITIONAL_DATA"),
    }
    assert_expression_results(spark, extension_and_class, cases)


@batched_hypothesis_settings
@given(names=text_batches("./aÉ \n"))
def test_extension_matches_splitext(spark, names):
    assert_expression_results(
        spark, files.extension, {n: os.path.splitext(n)[1][1:].lower() for n in names}
    )


def test_project_type(spark):
    cases = {
        ("a.zip", "b.pdf", "c.nvp"): "QDA_PROJECT",
        ("a.zip", "b.CSV"): "QD_PROJECT",
        ("README",): "OTHER_PROJECT",
        (): "NOT_A_PROJECT",
        (None,): "NOT_A_PROJECT",
        None: "NOT_A_PROJECT",
    }
    assert_expression_results(
        spark,
        lambda v: files.project_type(files.file_classes(v)),
        cases,
        "array<string>",
    )


def test_placeholder_file(spark):
    cases = {
        ("zenodo", "10.5555/demo.102", "t", None): "demo.102.zip",
        ("zenodo", "", "t", None): "dataset.zip",
        ("dataverse", "10.5555/x", "pdf", None): "dataset.zip",
        (None, None, "t", None): "dataset.zip",
        ("github", None, "csv-tools", "Reads PDFs"): "data.pdf",
        ("github", None, "pd", "f"): "README.md",
    }
    assert_expression_results(
        spark,
        lambda v: files.placeholder_file(v[0], v[1], v[2], v[3]),
        cases,
        "array<string>",
    )


def test_keyword_list(spark):
    cases = {
        "Grounded  Theory; NVivo|nvivo,,": ["grounded-theory", "nvivo", "nvivo"],
        "\t Field\xa0Notes \n": ["field-notes"],
        "ΟΔΟΣ, İ": ["οδος", "i̇"],
        " ; | ": [],
        None: [],
    }
    assert_expression_results(spark, text.keyword_list, cases)


@batched_hypothesis_settings
@given(inputs=text_batches(",;|aΣ- \t\x1c\x85 　​"))
def test_keywords_handle_unicode_whitespace(spark, inputs):
    parts = {
        raw: [part.lower().split() for part in re.split("[,;|]", raw)] for raw in inputs
    }
    expected = {
        raw: ["-".join(words) for words in parts[raw] if words] for raw in inputs
    }
    assert_expression_results(spark, text.keyword_list, expected)
    assert_expression_results(
        spark, text.keyword_count, {raw: len(expected[raw]) for raw in inputs}
    )


def test_without_tags(spark):
    cases = {
        "<p>a</p><p>b &amp; c</p>": "ab &amp; c",
        "1 < 2 and 3 > 2": "1  2",
        "a <> b": "a <> b",
        "<> a <b> c": "<> a  c",
        "<i>$1</i> <never closed": "$1 <never closed",
        "<" * 500_000: "<" * 500_000,
    }
    assert_expression_results(spark, text.without_tags, cases)


@batched_hypothesis_settings
@given(pages=text_batches("<>a\n"))
def test_without_tags_matches_reference_regex(spark, pages):
    assert_expression_results(
        spark, text.without_tags, {page: re.sub("<[^>]+>", "", page) for page in pages}
    )


def test_project_folder(spark):
    cases = {
        "Café Study: 2020!": "project_6_caf__study__2020_",
        "A very long title that exceeds thirty": "project_6_a_very_long_title_that_exceeds",
        "😀İ": "project_6__i_",
        "": "project_6_",
    }
    assert_expression_results(
        spark, lambda title: text.project_folder(F.lit(6), title), cases
    )


def test_tokens(spark):
    assert_expression_results(
        spark,
        text.tokens,
        {"Memo.Kit_2 – Café½ 𝐀😀": ["memo", "kit", "2", "café½", "𝐀"]},
    )


def test_doi_key(spark):
    cases = {
        "DOI:10.1/A": "10.1/a",
        "doi:doi:x": "doi:x",
        " doi:x": " doi:x",
        "doi:": None,
    }
    assert_expression_results(spark, text.doi_key, cases)


def test_short_label(spark):
    cases = {
        "Sec M / Div 72 - Scientific research and development": "D72: Scientific research and deve",
        "Div 00 - Unknown": "D00: Unknown",
        "Div 1 - \nDiv 2 - b\nc": "D2: b",
        "div 7 - " + "x" * 40: "div 7 - " + "x" * 24,
    }
    assert_expression_results(spark, labels.short_label, cases)


def test_calendar_day(spark):
    invalid_dates = [
        None,
        "",
        "2020",
        "2021-02-30",
        "2021-3-7",
        " 2021-03-07",
        "2021-03-07\n",
    ]
    invalid_dates += ["2021-03-07T00:00", "0000-01-01", "２０２１-03-07"]
    valid_dates = [
        date(2020, 2, 29),
        date(1, 1, 1),
        date(1582, 10, 10),
        date(9999, 12, 31),
    ]
    assert_expression_results(
        spark,
        dates.calendar_day,
        dict.fromkeys(invalid_dates) | {str(d): d for d in valid_dates},
    )


@pytest.mark.parametrize("day", [(2025, 3, 30), (2025, 10, 26), (1969, 12, 31)])
def test_timestamp_truncation_is_time_zone_independent(spark, day):
    def truncate_and_count_slots(time):
        slots_per_hour = dates.time_slot(
            time + dates.minutes_interval(60), 10
        ) - dates.time_slot(time, 10)
        return F.struct(
            dates.truncate_to_second(time), dates.truncate_to_hour(time), slots_per_hour
        )

    cases = {
        datetime(*day, 2, 30, 59, 999999): (
            datetime(*day, 2, 30, 59),
            datetime(*day, 2),
            6,
        )
    }
    assert_expression_results(spark, truncate_and_count_slots, cases, "timestamp_ntz")


@batched_hypothesis_settings
@given(
    texts=text_batches("a😀.\\'$\n\r"),
    cue_list=st.lists(
        st.text("a😀.\\'$_\r", min_size=1, max_size=3), min_size=8, max_size=8
    ),
)
def test_cues_match_literally_except_for_wildcard(spark, texts, cue_list):
    patterns = [".".join(map(re.escape, cue.split("_"))) for cue in cue_list]
    expected = {
        t: [i for i, pattern in enumerate(patterns) if re.search(pattern, t)]
        for t in texts
    }
    assert_expression_results(
        spark,
        lambda _: cues.matching_group_indices("value", [[c] for c in cue_list]),
        expected,
    )
