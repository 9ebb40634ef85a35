"""Helpers that build small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.sources.tables import create_literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RULES_SCHEMA = "host string, path string, verdict string"

# Syllables for synthetic languages: three in Latin script and one in Cyrillic.
SYLLABLES = {
    "north": "thr ing wh ight ough sh the and ly ck".split(),
    "south": "ción ña ado os ue rra ía lla que ez".split(),
    "alpine": "sch ung keit pf tz ü ein ö ach ß".split(),
    "steppe": "ст ов ни щи ая пр ый же ко ть".split(),
}

# Edge cases for tokenization, Unicode normalization and lowercasing.
EDGE_CASE_FRAGMENTS = [
    *"a B é e\u0301 \u0323\u0301 İ ß ﬁ Σ 中文 한 \u1112\u1161 😀 👩‍👩‍👧".split(),
    *"7 ٣ ½ 's 'll 'L ' . !? <| |>".split(),
    *[
        " ",
        "  ",
        "\n",
        "\n\n",
        " \n ",
        "\t",
        "\r\n",
        "\x0b",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2028",
    ],
    "<|endoftext|>",
    "<|startoftext|>",
]


def words(rng: Random, n_words: int, lang: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def random_prose(rng: Random, n_words: int, lang: str = "north") -> str:
    return " ".join(words(rng, n_words, lang))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    tokens = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 1)] = words(
            rng, rng.randint(0, 1), "south"
        )
    return " ".join(tokens)


def random_edge_case_text(rng: Random, n_fragments: int) -> str:
    return "".join(
        rng.choice(EDGE_CASE_FRAGMENTS) * rng.choice([1, 1, 1, 2, 5])
        for _ in range(n_fragments)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build (id, text) rows with nulls, blanks, duplicate ids, duplicate rows and one very long text."""
    rng = Random(0)
    article = random_prose(rng, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "one"),
        (5, article),
        (5, article),
        (5, random_prose(rng, 50, "south")),
        (None, article.upper()),
        (None, None),
        (-7, random_edge_case_text(rng, 200)),
        (8, "12 + 30 = 42"),
        (9, random_prose(rng, 14_000, "alpine")),
    ]


def make_texts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_literal_table(spark, rows, "doc_id long, text string").repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text, language, source) rows."""
    rows_with_length = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return create_literal_table(spark, rows_with_length, DOCUMENTS_SCHEMA).repartition(
        3
    )


def with_colliding_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns or are hard to handle.

    Each column holds its own name as a literal.
    """
    return df.withColumns(
        {name: F.lit(name) for name in (*COLLIDING_COLUMN_NAMES, *extra_names)}
    )


COLLIDING_COLUMN_NAMES = (
    *"row id_hash text_hash text_no start end count line site term vertex size spans".split(),
    "_route",
    "a.b c",
    "_" * 12,
)
