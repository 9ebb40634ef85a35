"""Tests for the report queries, using small catalogs with hand-computed results."""

from tests.builders import project

LONG_LABEL = "Sec A / Div 01 - " + "Farming " * 15


def catalog(*groups):
    """Build project rows from (repository ID, repository name, type, class, row count) tuples."""
    columns = ("repository_id", "download_repository_folder", "type", "primary_class")
    rows = [
        dict(zip(columns, values)) for *values, count in groups for _ in range(count)
    ]
    return [project(project_id, **row) for project_id, row in enumerate(rows)]


# Two repository names share ID 7, and 'Zed' sorts before 'ada' by code point.
SHARED_ID_CATALOG = catalog(
    (7, "ada", "QD", "b", 2),
    (7, "ada", "QD", "a", 2),
    (7, "ada", "QDA", "b", 1),
    (10, "big", "QD", LONG_LABEL, 1),
    (7, "Zed", "QD", "Div 97 - Unknown", 3),
)


def test_type_distribution_groups_and_sorts_by_repository_name_and_type(answer):
    assert answer("type_distribution", ordered=True, projects=SHARED_ID_CATALOG) == [
        ("Zed", "QD", 3),
        ("ada", "QD", 4),
        ("ada", "QDA", 1),
        ("big", "QD", 1),
    ]


def test_repository_list_sorts_by_id_then_name(answer):
    repositories = answer("repository_list", ordered=True, projects=SHARED_ID_CATALOG)
    assert repositories == [(7, "Zed"), (7, "ada"), (10, "big")]


def test_class_distribution_groups_by_repository_id_and_sorts_by_count_desc(answer):
    assert answer("class_distribution", ordered=True, projects=SHARED_ID_CATALOG) == [
        (7, "Div 97 - Unknown", 3),
        (7, "b", 3),
        (7, "a", 2),
        (10, LONG_LABEL, 1),
    ]


def test_dominant_class_breaks_ties_by_label_order(answer):
    assert answer("dominant_class", projects=SHARED_ID_CATALOG) == [
        ("Zed", "QD", 3, "Div 97 - Unknown", 3, "Div 97 - Unknown"),
        ("ada", "QD", 4, "a", 2, "a"),
        ("ada", "QDA", 1, "b", 1, "b"),
        ("big", "QD", 1, LONG_LABEL, 1, "Sec A / Div 01 - Farming Farming Farmi"),
    ]


def test_top_classes_are_limited_to_twenty_with_unique_ranks(answer):
    single_project_groups = [(1, "one", "QD", f"class {i:02}", 1) for i in range(23)]
    projects = catalog(
        *single_project_groups,
        (1, "other", "QD", "class 22", 1),
        (2, "two", "QD", LONG_LABEL, 1),
    )
    assert answer("top_classes", projects=projects) == [
        (1, 1, "class 22", 2, "class 22"),
        *((1, i + 2, f"class {i:02}", 1, f"class {i:02}") for i in range(19)),
        (2, 1, LONG_LABEL, 1, LONG_LABEL[:98]),
    ]


def test_histogram_series_does_not_merge_bars_with_same_truncated_label(answer):
    projects = catalog(
        (1, "one", "QD", "Div 97 - Unknown", 1),
        (1, "one", "QD", "A label that someone has typed in by hand", 1),
        (1, "one", "QD", LONG_LABEL, 2),
        (1, "one", "QD", f"{LONG_LABEL}and more", 3),
    )
    assert answer("histogram_series", ordered=True, projects=projects) == [
        (1, 1, "D01: Farming Farming Farming Farm", 3),
        (1, 2, "D01: Farming Farming Farming Farm", 2),
        (1, 3, "A label that someone has typed i", 1),
        (1, 4, "D97: Unknown", 1),
    ]


def test_repository_report_includes_all_five_sections(answer):
    projects = catalog((7, "b", "QD", "Div 97 - Unknown", 2), (7, "a", "QDA", "x", 1))
    assert answer("repository_report", projects=projects) == [
        ("chart", 1, 7, "a", None, 1, 2, None, "D97: Unknown"),
        ("chart", 2, 7, "a", None, 2, 1, None, "x"),
        ("chart", 3, 7, "b", None, 1, 2, None, "D97: Unknown"),
        ("chart", 4, 7, "b", None, 2, 1, None, "x"),
        ("findings", 1, 7, "a", None, None, 3, 2, "Div 97 - Unknown"),
        ("findings", 2, 7, "b", None, None, 3, 2, "Div 97 - Unknown"),
        ("overview", 1, None, "a", "QDA", None, 1, None, "x"),
        ("overview", 2, None, "b", "QD", None, 2, None, "Div 97 - Unknown"),
        ("ranking", 1, 7, "a", None, 1, 2, None, "Div 97 - Unknown"),
        ("ranking", 2, 7, "a", None, 2, 1, None, "x"),
        ("ranking", 3, 7, "b", None, 1, 2, None, "Div 97 - Unknown"),
        ("ranking", 4, 7, "b", None, 2, 1, None, "x"),
        ("summary", 1, None, None, None, None, 3, 1, None),
    ]
