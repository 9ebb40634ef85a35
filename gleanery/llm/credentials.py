"""Detect credentials in texts, and distinguish live ones from examples by their owner counts.

Regex patterns produce candidates. Each candidate's hash is then counted across the corpus by
distinct repositories and owners: a value with many owners is an example copied from documentation,
while a random-looking value with a single owner is probably live. Only hashes of the values are
ever shuffled or stored. Everything runs on Spark's built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.llm.execution import store, store_thin, stored_result
from gleanery.llm.rows import ROW_KEY, let, row_key, join_features
from gleanery.operators.joins import salted_lookup


@dataclass(frozen=True)
class Detector:
    """A Java regex whose matches are candidates if their `value_group` reaches `min_length`.

    Candidates from a `certain` detector are always reported. Those from other detectors are
    reported only when they look live, so their patterns can be permissive.
    """

    kind: str
    pattern: str
    min_length: int = 1
    value_group: int = 0
    certain: bool = False


# Secret assignments, cloud access key ids and long hexadecimal strings, followed by the published
# token formats of well-known services, passwords in URLs, private keys and opaque strings.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        value_group=2,
        certain=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", certain=True),
    Detector("hex", r"[0-9a-f]{24,}", certain=True),
    Detector(
        "service",
        r"(?<![\w-])(?:gh[opsur]_|glpat-|xox[abprs]-|sk_live_|sk-|AIza)[\w-]{20,}",
    ),
    Detector("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{16,}"),
    Detector("url", r"://[^\s:/@]++:([^\s/@]++)@", min_length=6, value_group=1),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]++)-----END [A-Z ]{1,32}-----",
        min_length=32,
        value_group=1,
    ),
    Detector(
        "opaque",
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{32})"
        r"(?=[A-Za-z+/]*+[0-9])(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])[A-Za-z0-9+/]++={0,2}",
    ),
)

# Common placeholders used instead of a real secret.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|xxxx|12345678"
)
MIN_DISTINCT_CHARACTERS = 7


def find_credentials(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 5,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Add `findings`: the credentials in `text`, sorted by start offset and then detector order.

    A finding has the `kind`, `start` and `end` of the full match, as 0-based character offsets with
    an exclusive end. One detector's matches are leftmost and don't overlap; matches from different
    detectors may. A finding also has its value's `n_owners` and `n_repositories`, and a `verdict`:

    - `example`: it has `example_owners` or more owners;
    - `weak`: it looks like a placeholder, or has few distinct characters;
    - `shared`: it looks live but has a few owners, for example after a fork;
    - `live`: it looks live and has one owner.

    Null and empty texts have no findings. Rows with a null owner count as one owner, and an owner's
    rows with a null repository as one repository. Duplicate rows count once and get the same
    findings.
    """
    findings = _findings(docs, owner, repository, example_owners, detectors)
    empty_findings = F.array().cast(findings.schema["findings"].dataType)
    return join_features(
        docs,
        findings,
        lambda row: {"findings": F.coalesce(row["findings"], empty_findings)},
    )


def count_ownership(candidates: DataFrame) -> DataFrame:
    """Return `n_owners` and `n_repositories` for each `value_hash`.

    Aggregation runs in stages, so the rows of a very common value never end up in a single task.
    """
    return (
        candidates.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
        .groupBy("value_hash")
        .agg(F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )


@stored_result
def _findings(
    docs: DataFrame,
    owner: str,
    repository: str,
    example_owners: int,
    detectors: Sequence[Detector],
) -> DataFrame:
    matches = F.concat(
        *(_extract_matches(index, detector) for index, detector in enumerate(detectors))
    )
    ownership_cols = F.xxhash64(owner).alias("owner"), F.xxhash64(repository).alias(
        "repository"
    )
    matches = store(
        docs.select(*row_key(), *ownership_cols, "text").select(
            *ROW_KEY, "owner", "repository", F.inline(matches)
        )
    )
    ownership_counts = store_thin(count_ownership(matches.filter("long_enough")))
    spans = store_thin(_with_match_offsets(matches).filter("long_enough"))

    verdict = (
        F.when(F.col("n_owners") >= example_owners, "example")
        .when(~F.col("looks_live"), "weak")
        .when(F.col("n_owners") > 1, "shared")
        .otherwise("live")
    )
    kind = F.lit([detector.kind for detector in detectors])[F.col("rank")]
    always_report = F.lit([detector.certain for detector in detectors])[F.col("rank")]
    finding = F.struct(
        kind.alias("kind"), "start", "end", "verdict", "n_owners", "n_repositories"
    )
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "rank", finding.alias("finding")))
    )
    return (
        salted_lookup(
            spans, ownership_counts, "value_hash", "inner", [*ROW_KEY, "start"]
        )
        .withColumn("verdict", verdict)
        .filter(always_report | F.col("verdict").isin("live", "shared"))
        .groupBy(ROW_KEY)
        .agg(sorted_findings["finding"].alias("findings"))
    )


def _extract_matches(detector_index: int, detector: Detector) -> Column:
    """Return a detector's matches in `text`, each with its length and `gap` since the previous."""
    pattern = F.lit(detector.pattern)

    def build_match_struct(part: Column, match_no: Column) -> Column:
        value = part["value"]
        has_enough_distinct_chars = (
            F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARACTERS
        )
        return F.struct(
            F.lit(detector_index).alias("rank"),
            match_no.alias("match_no"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["match"]).alias("length"),
            F.unhex(F.sha2(value, 256)).alias("value_hash"),
            (F.length(value) >= detector.min_length).alias("long_enough"),
            (has_enough_distinct_chars & ~value.rlike(PLACEHOLDER_PATTERN)).alias(
                "looks_live"
            ),
        )

    def build_match_array(matches: Column) -> Column:
        values = F.regexp_extract_all("text", pattern, detector.value_group)
        gaps = F.slice(F.split("text", detector.pattern), 1, F.size(matches))
        parts = F.arrays_zip(gaps, matches, values)
        named_parts = parts.cast(
            "array<struct<gap: string, match: string, value: string>>"
        )
        return F.when(
            F.size(matches) > 0, F.transform(named_parts, build_match_struct)
        ).otherwise(F.array())

    return let(F.regexp_extract_all("text", pattern, 0), build_match_array)


def _with_match_offsets(matches: DataFrame) -> DataFrame:
    """Add `start` and `end` offsets using a running sum, which is linear in the match count."""
    cumulative_window = Window.partitionBy(*ROW_KEY, "rank").orderBy("match_no")
    return (
        matches.drop("owner", "repository")
        .distinct()
        .withColumn(
            "end", F.sum(F.col("gap") + F.col("length")).over(cumulative_window)
        )
        .withColumn("start", F.col("end") - F.col("length"))
    )
