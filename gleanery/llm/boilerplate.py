"""Remove boilerplate: lines that occur on many different sites.

Lines are counted by distinct sites rather than occurrences, so lines repeated within one site are
kept. Every line gets a HyperLogLog sketch of its sites, merged map-side before the shuffle. Exact
counts are computed only for lines whose estimate is within the error margin of the threshold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.execution import store, store_thin, stored_result
from gleanery.llm.rows import (
    ROW_KEY,
    let,
    row_key,
    semi_join_keys,
    salted_join,
    join_sparse_features,
)
from gleanery.operators.joins import salted_lookup

# Estimates within this many standard errors of the threshold are verified with an exact count.
ERROR_MARGIN_STD_ERRORS = 6

_LINE_KEY = [*ROW_KEY, "line_no"]
_WHITESPACE_CHARS = " \t\r\x0b\x0c"

# Takes documents and returns the `ROW_KEY` of those with duplicates, plus a cluster id `component`.
FamilyGrouper = Callable[[DataFrame], DataFrame]


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = 10,
    spare_first: bool = False,
    sketch_bits: int = 12,
    families: FamilyGrouper | None = None,
) -> DataFrame:
    """Add `kept_text`, without the lines found on `min_sites` or more sites, and `n_removed`.

    Lines are split on line feeds and trimmed before comparison. Blank lines and null texts are
    always preserved. A row with a null site counts toward no site but is cleaned like any other,
    and duplicate rows don't increase a line's site count. A text that is entirely boilerplate,
    including one copied in full to that many sites, ends up empty.

    With `spare_first`, the first occurrence of each such line is kept, ordered by `doc_id` with
    nulls last. One copy of an article that many sites have copied is then retained.

    With `families`, such as `jaccard.families`, the pages that would lose a line are first grouped
    into duplicate clusters, and each cluster counts only toward the site of its first page. Only
    lines shared by *different* pages are then removed, and every copy of a widely copied article
    stays intact.
    """
    removals = _removals(docs, site, min_sites, spare_first, sketch_bits, families)
    return join_sparse_features(
        docs,
        removals,
        lambda removal: {
            "kept_text": F.when(removal.isNull(), F.col("text")).otherwise(
                _drop_lines(F.col("text"), removal["line_nos"])
            ),
            "n_removed": F.coalesce(F.array_size(removal["line_nos"]), F.lit(0)).cast(
                "long"
            ),
        },
    )


@stored_result
def widespread_lines(
    sightings: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return the `line` values that occur with at least `min_sites` distinct `site` values.

    Each row has `n_sites`, and `exact` indicates whether that is an exact count or an estimate.
    Each HyperLogLog sketch has 2 ** `sketch_bits` registers.
    """
    if min_sites < 2:
        raise ValueError("a line must be on at least two sites to be widespread")
    error_margin = max(
        1.0, min_sites * ERROR_MARGIN_STD_ERRORS * 1.04 / 2 ** (sketch_bits / 2)
    )
    sightings = sightings.filter("site IS NOT NULL").select("line", "site")
    estimates = store_thin(
        sightings.groupBy("line")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias(
                "n_sites"
            )
        )
        .filter(F.col("n_sites") >= min_sites - error_margin)
    )
    is_above_margin = F.col("n_sites") > min_sites + error_margin
    exact_counts = (
        salted_lookup(
            sightings, estimates.filter(~is_above_margin), "line", "left_semi", ["site"]
        )
        .groupBy("line")
        .agg(F.count_distinct("site").alias("n_sites"))
        .filter(F.col("n_sites") >= min_sites)
    )
    approx_counts = estimates.filter(is_above_margin).withColumn("exact", F.lit(False))
    return approx_counts.unionByName(exact_counts.withColumn("exact", F.lit(True)))


@stored_result
def _removals(
    docs: DataFrame,
    site: str,
    min_sites: int,
    spare_first: bool,
    sketch_bits: int,
    families: FamilyGrouper | None,
) -> DataFrame:
    """Return the `line_nos` to remove from each affected row.

    Lines are compared by hash; only the `families` callback receives the text itself.
    """
    site_hash = F.when(F.isnotnull(site), F.xxhash64(site)).alias("site")
    lines = store(
        docs.select(*row_key(), "doc_id", site_hash, "text")
        .select("*", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .drop("text")
        .withColumn("line", F.btrim("line", F.lit(_WHITESPACE_CHARS)))
        .filter(F.col("line") != "")
        .withColumn("line", F.unhex(F.md5("line")))
    )
    boilerplate_hashes = widespread_lines(lines, min_sites, sketch_bits).select("line")
    matches = salted_lookup(lines, boilerplate_hashes, "line", "left_semi", _LINE_KEY)
    if families:
        matches = store(matches)
        affected_docs = semi_join_keys(docs.select("doc_id", "text"), matches)
        sightings = store(
            _attribute_lines_to_first_site(matches, families(store(affected_docs)))
        )
        boilerplate_hashes = widespread_lines(sightings, min_sites, sketch_bits).select(
            "line"
        )
        matches = salted_lookup(
            matches, boilerplate_hashes, "line", "left_semi", _LINE_KEY
        )
    if spare_first:
        first_occurrence = F.min(
            F.struct(F.isnull("doc_id"), "doc_id", *_LINE_KEY)
        ).alias("first")
        matches = matches.join(
            matches.groupBy("line").agg(first_occurrence).select("first.*"),
            _LINE_KEY,
            "left_anti",
        )
    return matches.groupBy(ROW_KEY).agg(F.collect_set("line_no").alias("line_nos"))


def _attribute_lines_to_first_site(
    lines: DataFrame, cluster_members: DataFrame
) -> DataFrame:
    """Return each `line` and `site`, using the first non-null site within a duplicate cluster."""
    lines = store(
        lines.filter("site IS NOT NULL").join(
            cluster_members.hint("merge"), ROW_KEY, "left"
        )
    )
    first_site = F.min(F.struct(F.isnull("doc_id"), "doc_id", "site"))["site"].alias(
        "site"
    )
    clustered_lines = lines.filter("component IS NOT NULL")
    attributed_lines = salted_join(
        clustered_lines.drop("site"),
        clustered_lines.groupBy("component").agg(first_site),
        "component",
        "inner",
        _LINE_KEY,
    )
    unclustered_lines = lines.filter("component IS NULL")
    return unclustered_lines.select("line", "site").union(
        attributed_lines.select("line", "site")
    )


def _drop_lines(text: Column, line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_nos
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)
