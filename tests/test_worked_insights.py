"""Tests for the catalog analytics queries, using small tables with hand-computed results."""

from math import log

from pytest import approx

from tests.builders import at, make_child_rows, project, make_record

QDA = "QDA_PROJECT"
DIVISIONS = [
    {"division": division, "section": section, "name": name}
    for division, section, name in [
        ("01", "A", "Crops"),
        ("02", "A", "Trees"),
        ("85", "P", "Schools"),
    ]
]
CROPS = "Sec A / Div 01 - Crops"
TREES = "Sec A / Div 02 - Trees"


def make_projects_df(column_names: str, *rows):
    """Build project rows from values for the given columns, with IDs starting at 1."""
    columns = column_names.replace("source", "download_repository_folder").split()
    return [
        project(project_id, **dict(zip(columns, row)))
        for project_id, row in enumerate(rows, start=1)
    ]


def make_files_df(*rows):
    """Build file rows from (project ID, class, file type) tuples."""
    file_rows = make_child_rows(
        "file_type", [(project_id, file_type) for project_id, _, file_type in rows]
    )
    return [
        row | {"class": file_class} for row, (_, file_class, _) in zip(file_rows, rows)
    ]


def test_class_pairs_are_directional_and_shares_sum_to_one(answer):
    pairs = [
        ("a", "b", "u"),
        ("a", "b", "u"),
        ("a", None, ""),
        ("a", "a", None),
        ("b", "a", "u"),
    ]
    assert answer(
        "class_pairs",
        projects=make_projects_df("primary_class secondary_class project_url", *pairs),
    ) == [
        ("a", "", 1, 0, 0.25),
        ("a", "a", 1, 0, 0.25),
        ("a", "b", 2, 1, 0.5),
        ("b", "a", 1, 1, 1.0),
    ]


def test_taxonomy_rollup_counts_each_project_once_per_level(answer):
    classes = [
        (CROPS, TREES),
        (CROPS, None),
        ("by hand", CROPS),
        ("by hand", CROPS.lower()),
    ]
    projects = make_projects_df("primary_class secondary_class", *classes)
    assert answer(
        "taxonomy_rollup", projects=projects, industry_divisions=DIVISIONS
    ) == [
        ("division", "A", "01", 2, 1, 3),
        ("division", "A", "02", 0, 1, 1),
        ("division", "P", "85", 0, 0, 0),
        ("section", "A", "", 2, 2, 3),
        ("section", "P", "", 0, 0, 0),
        ("total", "", "", 4, 3, 4),
        ("unlisted", "", "", 2, 1, 2),
    ]


def test_license_mix_uses_first_license_per_project(answer):
    licenses = make_child_rows(
        "license", [(1, "CC0"), (1, "MIT"), (2, "cc0"), (3, "cc0 "), (9, "orphan")]
    )
    assert answer(
        "license_mix",
        projects=make_projects_df("type", [QDA], [""], [""], [QDA]),
        project_licenses=licenses[::-1],
        project_files=make_child_rows(
            "file_name", [(1, "a"), (1, "a"), (2, "b"), (9, "c")]
        ),
    ) == [
        ("zenodo", "cc0", 2, 1, 3, 0.5),
        ("zenodo", "cc0 ", 1, 0, 0, 0.25),
        ("zenodo", "unknown", 1, 1, 0, 0.25),
    ]


def test_upload_trend_deduplicates_datasets_and_fills_missing_years(answer):
    uploads = [
        ("a", "2001", QDA),
        ("a", "2020-99", ""),
        ("b", "20231", QDA),
        ("c", "2023", ""),
    ]
    uploads += [
        ("", "2010", QDA),
        ("d", "c. 2019", ""),
        ("e", None, ""),
        ("f", "٢٠١٩", ""),
    ]
    assert answer(
        "upload_trend",
        projects=make_projects_df("project_url upload_date type", *uploads),
    ) == [
        ("zenodo", 2020, 1, 0, 1),
        ("zenodo", 2021, 0, 0, 1),
        ("zenodo", 2022, 0, 0, 1),
        ("zenodo", 2023, 2, 1, 3),
    ]


SEARCH_RESULTS = make_projects_df(
    "source query_string project_url type",
    *(("s", "wide", url, "") for url in "1123"),
    ("s", "wide", "1", QDA),
    ("s", "wide", None, QDA),
    *(("s", "inside", url, "") for url in "12"),
    *(("s", "late", url, "") for url in "34"),
    ("s", "early", "4", ""),
    ("s", "own", "5", ""),
    ("t", "wide", "5", ""),
)


def test_term_yield_counts_hits_datasets_and_exclusive_datasets(answer):
    search_terms = [{"source": "s", "query_string": "unused", "term_ord": 1}]
    assert answer("term_yield", projects=SEARCH_RESULTS, search_terms=search_terms) == [
        ("s", "early", 1, 1, 0, 0),
        ("s", "inside", 2, 2, 0, 0),
        ("s", "late", 2, 2, 0, 0),
        ("s", "own", 1, 1, 1, 0),
        ("s", "unused", 0, 0, 0, 0),
        ("s", "wide", 6, 3, 0, 1),
        ("t", "wide", 1, 1, 1, 0),
    ]


def test_term_overlap_is_computed_per_source(answer):
    assert answer("term_overlap", projects=SEARCH_RESULTS) == [
        ("s", "early", "late", 1, 1 / 2),
        ("s", "inside", "wide", 2, 2 / 3),
        ("s", "late", "wide", 1, 1 / 4),
    ]


def test_term_cover_selects_greedily_until_marginal_gain_is_zero(answer):
    assert answer("term_cover", projects=SEARCH_RESULTS) == [
        ("s", 1, "wide", 3, 3),
        ("s", 2, "early", 1, 4),
        ("s", 3, "own", 1, 5),
        ("t", 1, "wide", 1, 1),
    ]


def test_cue_coverage_counts_partial_word_and_deciding_matches(answer):
    titles = ["Toward", "Toward the ward", "Ward art", "Field-Notes on smart carts"]
    records = [
        make_record(record_id, title=title) for record_id, title in enumerate(titles)
    ]
    rules = [
        {"rule_ord": 5, "division": "90", "cues": ["art", "field_notes", "never"]},
        {"rule_ord": 2, "division": "86", "cues": ["ward", "ward", "", None]},
    ]
    assert answer(
        "cue_coverage", staged_records=records + records[:1], class_rules=rules
    ) == [
        (2, "ward", "86", 3, 1, 3),
        (5, "art", "90", 2, 1, 1),
        (5, "field_notes", "90", 1, 0, 1),
        (5, "never", "90", 0, 0, 0),
    ]


def test_dataset_history_starts_new_version_when_state_reverts(answer):
    def make_snapshot(record_id, minute, **state):
        return make_record(
            record_id, project_url="u", title="T", fetched_at=at(minute), **state
        )

    records = [
        make_snapshot(1, 0, files=["a", None]),
        make_snapshot(2, 1, files=["a", None]),
        make_snapshot(3, 5, files=["a", None]),
    ]
    records += [
        make_snapshot(9, 2, files=[None, "a"]),
        make_snapshot(4, 5, license="MIT"),
        records[0],
        make_record(7, project_url=""),
    ]
    assert answer("dataset_history", staged_records=records) == [
        ("u", 1, "T", None, 1, at(0), at(2), 2),
        ("u", 2, "T", None, 1, at(2), at(5), 1),
        ("u", 3, "T", None, 1, at(5), at(5), 1),
        ("u", 4, "T", "MIT", 0, at(5), None, 1),
    ]


def test_dataset_clusters_link_transitively_by_url_and_doi(answer):
    links = [
        ("s", "a", ""),
        ("s", "a", "doi:10/X"),
        ("t", "b", "10/x"),
        ("t", "b", "10/y"),
        ("u", None, "DOI:10/Y"),
    ]
    links += [("s", "A", " 10/x"), ("s", "", "doi:"), ("s", "", "doi:")]
    assert answer(
        "dataset_clusters", projects=make_projects_df("source project_url doi", *links)
    ) == [
        *((project_id, 1, 5, 3) for project_id in (1, 2, 3, 4, 5)),
        *((project_id, project_id, 1, 1) for project_id in (6, 7, 8)),
    ]


def test_file_type_profile_breaks_top_project_ties_by_lowest_id(answer):
    files = make_files_df(
        *[(3, "P", "pdf")] * 2,
        *[(2, "P", "pdf")] * 2,
        (1, "P", "pdf"),
        (3, "X", "pdf"),
        (9, "P", "pdf"),
    )
    projects = make_projects_df("source project_url", ("s", "a"), ("t", "a"), ("t", ""))
    assert answer("file_type_profile", project_files=files, projects=projects) == [
        ("P", "pdf", 5, 3, 1, 2, 2, 2),
        ("X", "pdf", 1, 1, 0, 1, 3, 1),
    ]


def test_file_type_bundles_require_one_percent_support(answer):
    types_by_project = ["aab", "abc", "abc", "c", *"z" * 296]
    files = make_files_df(
        *(
            (project_id, "", file_type)
            for project_id, types in enumerate(types_by_project)
            for file_type in types
        )
    )
    assert answer("file_type_bundles", project_files=files) == [
        (["a"], 1, 3),
        (["a", "b"], 2, 3),
        (["b"], 1, 3),
        (["c"], 1, 3),
        (["z"], 1, 296),
    ]


def test_class_keywords_require_three_projects_and_lift_of_two(answer):
    projects_by_keyword = {
        "own": [1, 2, 3, 99],
        "just": [1, 2, 3, 4, 5, 6],
        "wide": range(1, 8),
        "rare": [1, 1, 2],
    }
    keywords = make_child_rows(
        "keyword",
        [
            (project_id, keyword)
            for keyword, ids in projects_by_keyword.items()
            for project_id in ids
        ],
    )
    projects = make_projects_df("primary_class", *"aaabbbbbbbbb")
    assert answer("class_keywords", projects=projects, project_keywords=keywords) == [
        ("a", 1, "just", 3, 2.0),
        ("a", 2, "own", 3, 4.0),
    ]


# Three authors connected through two projects, one isolated author, and placeholder or missing names.
PERSON_ROLES = make_child_rows(
    "name",
    [
        (1, "b"),
        (1, "b"),
        (1, "hub"),
        (2, "hub"),
        (2, "C"),
        (3, "B"),
        (3, "Unknown"),
        (1, "Unknown"),
        (3, None),
        (4, ""),
    ],
)


def test_coauthor_groups_are_connected_components(answer):
    assert answer("coauthor_groups", person_roles=PERSON_ROLES) == [
        ("B", "B", 1, 1),
        ("C", "C", 3, 2),
        ("b", "C", 3, 2),
        ("hub", "C", 3, 2),
    ]


def test_author_influence_converges_to_stationary_distribution(answer):
    # Each leaf node receives half of its own score and a quarter of the hub's (0.75 - 2 * leaf_score).
    leaf_score = 0.15 / 4 + 0.85 * 0.75 / 4
    assert answer("author_influence", person_roles=PERSON_ROLES) == [
        ("B", 1, approx(0.25)),
        ("C", 1, approx(leaf_score)),
        ("b", 1, approx(leaf_score)),
        ("hub", 2, approx(0.75 - 2 * leaf_score)),
    ]


def test_metadata_completeness_treats_placeholders_as_missing(answer):
    column_names = "title description doi project_url upload_date language"
    projects = make_projects_df(
        column_names,
        ("Untitled", " ", "", None, None, "unknown"),
        ("untitled", "d", "x", "", "2020", "en"),
    )
    assert answer(
        "metadata_completeness",
        projects=projects,
        project_licenses=make_child_rows(
            "license", [(1, "unknown"), (1, "MIT"), (2, ""), (9, "MIT")]
        ),
        project_keywords=make_child_rows("keyword", [(1, ""), (2, "k")]),
        person_roles=make_child_rows("name", [(1, "Unknown"), (1, None)]),
    ) == [
        ("zenodo", "description", 2, 0, 0.0),
        ("zenodo", "doi", 2, 1, 0.5),
        ("zenodo", "keywords", 2, 0, 0.0),
        ("zenodo", "language", 2, 1, 0.5),
        ("zenodo", "license", 2, 1, 0.5),
        ("zenodo", "people", 2, 2, 1.0),
        ("zenodo", "project_url", 2, 2, 1.0),
        ("zenodo", "title", 2, 1, 0.5),
        ("zenodo", "upload_date", 2, 1, 0.5),
    ]


def test_catalog_search_scores_latest_text_per_dataset(answer):
    documents = [
        ("a", "Tide", "outdated"),
        ("a", "Kelp", "kelp, tide"),
        ("b", "Tide", ""),
        ("c", "tide", ""),
    ]
    documents += [("d", "Salt", "and sand"), (None, "Kelp", "")]
    terms = [
        {"source": source, "query_string": "Kelp tide TIDE", "term_ord": 1}
        for source in "st"
    ]
    # The four datasets average two tokens each; one contains 'kelp' and three contain 'tide'.
    kelp_idf = log(1 + 3.5 / 1.5)
    tide_idf = log(1 + 1.5 / 3.5)
    projects = make_projects_df("project_url title description", *documents)
    assert [
        row[1:]
        for row in answer("catalog_search", projects=projects, search_terms=terms)
    ] == [
        (1, 2, approx(kelp_idf * 4.4 / 3.65 + tide_idf * 2.2 / 2.65)),
        (2, 3, approx(tide_idf * 2.2 / 1.75)),
        (3, 4, approx(tide_idf * 2.2 / 1.75)),
    ]


INVALID_TABLES = {
    "projects": make_projects_df(
        "type primary_class secondary_class class",
        ("QD_PROJECT", CROPS, TREES, CROPS),
        (QDA, CROPS, None, CROPS),
        ("QD_PROJECT", CROPS, CROPS, TREES),
        ("OTHER_PROJECT", CROPS, "by hand", CROPS),
    ),
    "project_files": make_files_df(
        (1, "PRIMARY_DATA", ""),
        (3, "PRIMARY_DATA", ""),
        (3, "ANALYSIS_DATA", ""),
        (4, "odd", ""),
        (9, "", ""),
    ),
    "project_licenses": make_child_rows(
        "license", [(1, "MIT"), (2, "MIT"), (3, "MIT"), (3, "MIT")]
    ),
    "person_roles": make_child_rows("name", [(1, None), (9, "gone")]),
    "industry_divisions": DIVISIONS,
}


def test_validate_catalog_detects_all_seven_violation_types(answer):
    assert answer("validate_catalog", **INVALID_TABLES) == [
        ("person_roles", 2, "orphan"),
        ("project_files", 5, "orphan"),
        ("projects", 2, "no_files"),
        ("projects", 3, "class_copy"),
        ("projects", 3, "license_count"),
        ("projects", 3, "secondary_repeats"),
        ("projects", 3, "wrong_type"),
        ("projects", 4, "license_count"),
        ("projects", 4, "unknown_label"),
    ]


def test_repair_catalog_logs_each_change_once(answer):
    assert answer("repair_catalog", **INVALID_TABLES) == [
        ("person_roles", 2, "set_aside", None, None),
        ("project_files", 5, "set_aside", None, None),
        ("project_licenses", 2, "set_aside", None, None),
        ("project_licenses", 4, "set_aside", None, None),
        ("projects", 2, "set_aside", None, None),
        ("projects", 3, "set_class", TREES, CROPS),
        ("projects", 3, "set_secondary_class", CROPS, None),
        ("projects", 3, "set_type", "QD_PROJECT", QDA),
        ("projects", 4, "add_license", None, None),
    ]


def test_compare_catalogs_uses_latest_project_per_url(answer):
    base_values = ("T", "OTHER_PROJECT", "Div 82 - Unknown", None, None)
    column_names = "project_url title type primary_class upload_date language"
    projects = make_projects_df(
        column_names,
        ["same", "Outdated"],
        ["same", *base_values],
        ["changed", *base_values],
        ["lost"],
        [None],
    )
    staged_records = [
        make_record(
            1,
            project_url="same",
            title="T",
            files=["b", "a", "a"],
            creators=[{"name": None}],
        ),
        make_record(
            2,
            project_url="changed",
            title="T",
            language="",
            files=["A"],
            keywords_raw="k",
        ),
        make_record(3, project_url="added", files=["x", "y"]),
    ]
    assert answer(
        "compare_catalogs",
        projects=projects,
        project_files=make_child_rows(
            "file_name", [(1, "old"), (2, "a"), (2, "b"), (3, "a"), (4, "z"), (4, "z")]
        ),
        project_licenses=make_child_rows("license", [(2, "unknown"), (3, "unknown")]),
        staged_records=staged_records,
    ) == [
        ("added", None, 3, "added", [], 2, 0),
        ("changed", 3, 2, "changed", ["language", "files", "keywords"], 1, 1),
        ("lost", 4, None, "lost", [], 0, 1),
        ("same", 2, 1, "same", [], 0, 0),
    ]
