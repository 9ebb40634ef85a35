"""Generators for small random tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted response bodies. Values are drawn
from short lists, so nulls, empty strings, ties, duplicates and hot keys are common.
"""

from __future__ import annotations

import json
from random import Random

from tests.builders import at, project, make_record, reply

SOURCES = [
    (3, "shelf", 1, "zenodo"),
    (5, "vault", 2, "dataverse"),
    (8, "forge", 2, "github"),
    (9, "Straße", 7, "dataverse"),
    (12, "attic", 9, "oai"),
    (20, "idle", 11, "zenodo"),
]
TERMS = ["ward", "oral history", "Café", "--"]
RULES = [
    (10, "72", ["memo.kit", "oral_histor", None, ""]),
    (20, "33", ["ward", "ward", "c++", "it's", "${x}", "a\\b"]),
    (30, "72", ["café", "_lone"]),
    (40, "97", ["radio club", "100%"]),
    (45, "05", []),
    (50, "01", ["grain", "ward"]),
]
DIVISIONS = [
    ("72", "K", "Study"),
    ("33", "Q", "Care " * 30),
    ("01", "K", "Farms"),
    ("1", "A", ""),
]
LABELS = [
    f"Sec {section} / Div {code} - {name}" for code, section, name in DIVISIONS[:3]
]
EDGE_CASE_LABELS = [
    "Div 97 - Unknown",
    "",
    "div 5 - x",
    "Div 5 - \nDiv ٣ - 😀 y",
    "😀" * 40,
    "～",
]

WORDS = [
    *"ward toward 𝐀ward 😀ward Grain CAFÉ memo.kit memoxkit oral history radio club".split(),
    *'c++ it\'s ${x} a\\b 100% alone PDF docx <b> </b> <> < "q" , tide'.split(),
    *["oral\nhistory", "oral\rhistory", "\r\n", " ", "x" * 600],
]
FILES = [
    "a.QDPX",
    "b.pdf",
    ".nvp",
    "c.",
    "v1.2/README",
    "d/.e.txt",
    "f.tar.gz",
    "g.pdf ",
    "",
    "/",
]
ENTRY_TYPES = ["file", "file", "dir"]
URLS = [None, "", "U0", *["u0"] * 5, *(f"u{number}" for number in range(1, 9))]
DATES = [
    None,
    "",
    "2020",
    "2021-02-30",
    "2020-02-29",
    "0000-01-01",
    "2017-3-7",
    "2023-05-06T07:08",
]
NAMES = [
    None,
    "",
    "Unknown",
    "ash",
    "Ash",
    "Ash ",
    *(f"Person {number}" for number in range(25)),
]
LICENSES = ["", " ", "unknown", "MIT", "mit", "CC-BY", "none", "NOASSERTION"]
KEYWORDS = ["", "oral", "history", "radio", "club", "ward", "é", "z"]
MINUTES = [0, 0, 0.005, 0.01, 5, 10, 10.000001, 20, 50, 80.000001, 110, 600, 1440]
WRONG_TYPE_VALUES = [
    None,
    7,
    1.5,
    True,
    "text",
    [],
    [None],
    ["text"],
    {},
    {"id": 1},
    [{"id": None}],
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    '"{}"',
    "{",
    "{} x",
    "{}{}",
    "{},{}",
    "[]]",
    "403 CAPTCHA",
]
NO_RESULT_BODIES = [
    "{}",
    " []\n",
    '{"items": {"0": 1}}',
    '{"hits": 1, "note": "not a robot"}',
]


def generate_edge_case_tables(seed: int, size: int = 120) -> dict[str, list[dict]]:
    """Generate all input tables. With `size` 0, only the settings tables have rows."""
    rng = Random(seed)
    staged_records = [
        _random_record(rng, record_id) for record_id in _random_ids(rng, size)
    ]
    projects = [
        _random_project(rng, project_id) for project_id in _random_ids(rng, size)
    ]
    parent_ids = [row["id"] for row in projects[5:] + projects[:1] * 20] + [10**12 + 1]

    def random_child_rows(count: int, **choices: list) -> list[dict]:
        choices["project_id"] = parent_ids
        return [
            {
                "id": row_id,
                **{name: rng.choice(values) for name, values in choices.items()},
            }
            for row_id in _random_ids(rng, count)
        ]

    file_columns = {
        "class": ["ANALYSIS_DATA", "PRIMARY_DATA", *["ADDITIONAL_DATA"] * 3],
        "file_type": ["pdf", "PDF", "zip", "unknown", ""],
        "file_name": FILES,
        "status": ["SUCCEEDED"],
    }
    keywords = random_child_rows(4 * size, keyword=KEYWORDS)
    class_by_project = {row["id"]: row["primary_class"] for row in projects}
    for row in keywords[::3]:
        row["keyword"] = f"typical of {class_by_project.get(row['project_id'])}"
    return {
        "api_responses": [
            _random_reply(rng, response_id)
            for response_id in _random_ids(rng, 4 * size)
        ],
        "staged_records": staged_records
        + staged_records[:1] * 30
        + staged_records[::9],
        "projects": projects,
        "project_files": random_child_rows(3 * size, **file_columns),
        "project_keywords": keywords,
        "project_licenses": random_child_rows(size, license=LICENSES),
        "person_roles": random_child_rows(
            size // 2, name=NAMES, role=["AUTHOR", "EDITOR"]
        ),
        "project_notes": random_child_rows(
            size, note=[None, "", *(_random_text(rng) for _ in range(40))]
        ),
        **_make_settings_tables(),
    }


def _make_settings_tables() -> dict[str, list[dict]]:
    columns = ("source_ord", "source", "repository_id", "api_format")
    sources = [
        dict(zip(columns, row), repository_url="https://x.example/") for row in SOURCES
    ]
    return {
        "harvest_sources": sources[::-1],
        "search_terms": [
            {"source": source, "query_string": term, "term_ord": -(index // 2)}
            for source in [*(row[1] for row in SOURCES[:-1]), "gone"]
            for index, term in enumerate(TERMS)
        ],
        "class_rules": [
            dict(zip(("rule_ord", "division", "cues"), row)) for row in RULES[::-1]
        ],
        "industry_divisions": [
            dict(zip(("division", "section", "name"), d)) for d in DIVISIONS
        ],
    }


def _random_ids(rng: Random, count: int) -> list[int]:
    return rng.sample(range(-(10**6), 10**12), count)


def _random_text(rng: Random) -> str:
    return " ".join(rng.choices(WORDS, k=rng.choice([0, 1, 1, 2, 4])))


def _random_values(rng: Random, values: list) -> list:
    return rng.choices(values, k=rng.randrange(4))


def _random_source(rng: Random) -> str:
    return rng.choice(
        ["shelf", "shelf", "vault", "vault", "forge", "Straße", "attic", "gone"]
    )


def _corrupt_value(rng: Random, value):
    """Recursively drop a few keys and replace a few values with ones of the wrong type."""
    if rng.random() < 0.025:
        return rng.choice(WRONG_TYPE_VALUES)
    if isinstance(value, dict):
        return {
            key: _corrupt_value(rng, item)
            for key, item in value.items()
            if rng.random() > 0.12
        }
    return (
        [_corrupt_value(rng, item) for item in value]
        if isinstance(value, list)
        else value
    )


def _random_hit(rng: Random, source: str) -> dict:
    license_name = rng.choice([None, *LICENSES])
    date = rng.choice(DATES[1:])
    if source == "shelf":
        metadata = {
            "title": _random_text(rng),
            "description": _random_text(rng),
            "doi": rng.choice([None, "", "10.1/a", "10.1/", "plain"]),
            "publication_date": rng.choice(DATES),
            "language": rng.choice([None, "", "de"]),
            "license": rng.choice(
                [{"id": license_name}, [{"id": license_name}, 1], "MIT", []]
            ),
            "keywords": _random_values(rng, WORDS),
            "creators": [{"name": name} for name in _random_values(rng, NAMES[:5])],
        }
        files = [{"key": name} for name in _random_values(rng, FILES)]
        return {
            "id": rng.choice([None, -4, 2**40, "x"]),
            "files": files,
            "metadata": metadata,
        }
    description = rng.choice([None, _random_text(rng)])
    common_fields = {
        "description": description,
        "updated_at": date,
        "published_at": date,
    }
    if source == "forge":
        return common_fields | {
            "name": rng.choice(["", "k1", "k2", "csv"]),
            "html_url": rng.choice(URLS),
            "language": rng.choice([None, "", "R"]),
            "license": rng.choice([None, {"spdx_id": license_name}]),
            "owner": {"login": rng.choice([None, "", "o", "o", "o"])},
            "topics": rng.choice([None, [""], _random_values(rng, WORDS)]),
        }
    return common_fields | {
        "name": _random_text(rng),
        "url": rng.choice(URLS),
        "global_id": rng.choice([None, "", "o/k1", "o/k1", "o/k2", "never"]),
        "license": license_name,
        "subjects": _random_values(rng, WORDS),
        "authors": rng.choice([None, _random_values(rng, NAMES[:5])]),
    }


def _random_reply(rng: Random, response_id: int) -> dict:
    source = _random_source(rng)
    kind = rng.choice(["search", "files"])
    if kind == "search":
        hits = [
            _corrupt_value(rng, _random_hit(rng, source))
            for _ in range(rng.choice([0, 1, 2, 3, 3, 22]))
        ]
        body = json.dumps(
            {"hits": {"hits": hits}, "data": {"items": hits}, "items": hits}
        )
        body = rng.choice(
            [body, '{"hits": [], "data": null, "items": [1], ' + body[1:]]
        )
    else:
        entries = [
            {
                "name": name,
                "type": rng.choice(ENTRY_TYPES),
                "dataFile": {"filename": name},
            }
            for name in _random_values(rng, FILES)
        ]
        payload = (
            entries
            if source == "forge"
            else {"data": {"latestVersion": {"files": entries}}}
        )
        body = json.dumps(_corrupt_value(rng, payload))
    return reply(
        0,
        rng.choice(
            [body] * 6 + [rng.choice(MALFORMED_BODIES), rng.choice(NO_RESULT_BODIES)]
        ),
        source,
        kind=kind,
        query_string=rng.choice([*TERMS[:3] * 3, "WARD", None]),
        lookup_key=rng.choice([None, "", "O/K1", "o/k1", "o/k1", "o/k2"]),
        status=rng.choice([200] * 12 + [None, 429, 503]),
        fetched_at=at(rng.choice(MINUTES)),
    ) | {"response_id": response_id}


def _random_record(rng: Random, record_id: int) -> dict:
    creators = [
        None,
        *({"name": name, "role": role} for name in NAMES[:4] for role in (None, "X")),
    ]
    return make_record(
        0,
        source=_random_source(rng),
        query_string=rng.choice([*TERMS, "unplanned"]),
        fetched_at=at(rng.choice(MINUTES)),
        title=rng.choice(["", "", _random_text(rng)]),
        description=rng.choice([None, _random_text(rng), "y" * 1200 + " grain"]),
        project_url=rng.choice([*URLS, "fresh", "fresh too"]),
        doi=rng.choice([None, "", "10.1/a", "plain"]),
        upload_date=rng.choice(DATES),
        language=rng.choice([None, "", "de"]),
        license=rng.choice([None, None, None, "", " "]),
        keywords_raw=rng.choice(
            [None, " ;|, ", "Oral \x1fHistory; radio|club,\xa0A-b \x85"]
        ),
        files=rng.choice(
            [None, [], [None], [None], _random_values(rng, [None, *FILES])]
        ),
        creators=rng.choice([None, _random_values(rng, creators)]),
    ) | {"record_id": record_id}


def _random_project(rng: Random, project_id: int) -> dict:
    label = rng.choice(LABELS * 2 + EDGE_CASE_LABELS)
    similar_title = " ".join(
        rng.sample("One two THREE four five six".split(), rng.randint(3, 6))
    )
    return project(
        project_id,
        query_string=rng.choice([*TERMS, "unplanned"]),
        repository_id=rng.choice([1, 2]),
        project_url=rng.choice([rng.choice(URLS), f"u{rng.randrange(200)}"]),
        type=rng.choice(
            ["QDA_PROJECT", "QD_PROJECT", "OTHER_PROJECT", "NOT_A_PROJECT"]
        ),
        primary_class=label,
        secondary_class=rng.choice([None, None, *LABELS, *EDGE_CASE_LABELS[:2]]),
        title=rng.choice(
            ["Untitled", _random_text(rng), _random_text(rng), similar_title]
        ),
        description=_random_text(rng),
        language=rng.choice([None, "", "unknown", "de"]),
        doi=rng.choice(["", "doi:", "DOI:doi:"])
        + rng.choice(["", f"10.1/{rng.randrange(60)}"]),
        upload_date=rng.choice([date for date in DATES if date != "0000-01-01"]),
        download_date=at(rng.choice([0, 5, 600, 1440])),
        download_repository_folder=rng.choice(["shelf", "vault", "forge", "é"]),
    ) | {"class": rng.choice([label, label, "other"])}
