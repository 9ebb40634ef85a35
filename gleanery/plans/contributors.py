"""Contributor entity resolution: merge the spelling variants of a name into one person record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.analytics.datasets import with_source_column
from gleanery.functions.text import UNKNOWN_PERSON, tokens
from gleanery.operators.joins import salted_lookup
from gleanery.plans.repair import quarantine_table_name
from gleanery.schemas import conform_to_schema
from gleanery.sources.scratch import materialize, scratch_scope
from gleanery.sources.store import Snapshot, open_store

PEOPLE = "people"
PERSON_PROJECTS = "person_projects"
QUARANTINE_TABLE = quarantine_table_name("person_roles")
ORPHAN, NOBODY = "orphan", "nobody"


def person_key(name: Column | str) -> Column:
    """Build a match key from a name's tokens, so 'Doe, Jo', 'DOE JO' and the login 'doe-jo' match.

    Accents and word order matter. The key is null if the name has no tokens or is `UNKNOWN_PERSON`.
    """
    key = F.array_join(tokens(name), " ")
    return F.when(~key.isin("", UNKNOWN_PERSON.lower()), key)


def resolve_contributors(
    roles: DataFrame, projects: DataFrame, folder: str
) -> Snapshot:
    """Deduplicate contributors and atomically replace the folder's tables with the result.

    `people` has each person's key, their minimum row id as `person_id`, the `name` used by the most
    projects, all their `spellings`, and their project and source counts. `person_projects` links
    people to projects, with `n_rows` counting the role rows per link. Orphaned rows and rows without
    a usable name are quarantined in `person_roles_set_aside` with a `reason`.
    """
    spark = roles.sparkSession
    roles = conform_to_schema(roles, "person_roles")
    sources = with_source_column(projects).selectExpr(
        "id AS project_id", "source", "true AS is_stored"
    )
    reason = F.when(F.isnull("is_stored"), ORPHAN).when(F.isnull("person_key"), NOBODY)
    with scratch_scope(spark):
        flagged_roles = materialize(
            salted_lookup(roles, sources, "project_id", "left", ["id"])
            .withColumn("person_key", person_key("name"))
            .withColumn("reason", reason)
        )
        valid_roles = flagged_roles.filter("reason IS NULL")
        links = materialize(
            valid_roles.groupBy("person_key", "project_id", "source").agg(
                F.min("id").alias("first_id"), F.count("*").alias("n_rows")
            )
        )
        store = open_store(spark, folder).emptied()
        written_tables = store.write({PEOPLE: _aggregate_people(valid_roles, links)})
        person_ids = (
            store.preview(written_tables).read(PEOPLE).select("person_key", "person_id")
        )
        resolved_links = salted_lookup(
            links, person_ids, "person_key", "inner", ["project_id"]
        )
        return store.commit(
            replace={
                **written_tables,
                PERSON_PROJECTS: resolved_links.select(
                    "person_id", "project_id", "n_rows"
                ),
                QUARANTINE_TABLE: flagged_roles.filter("reason IS NOT NULL").select(
                    *roles.columns, "reason"
                ),
            }
        )


def _aggregate_people(valid_roles: DataFrame, links: DataFrame) -> DataFrame:
    """Build one row per person, pre-aggregating by spelling and source to limit skew on hot keys."""
    names = (
        valid_roles.groupBy("person_key", "name")
        .agg(F.count_distinct("project_id").alias("n_projects"))
        .groupBy("person_key")
        .agg(
            F.min_by("name", F.struct(-F.col("n_projects"), "name")).alias("name"),
            F.sort_array(F.collect_list("name")).alias("spellings"),
        )
    )
    totals = links.groupBy("person_key").agg(
        F.min("first_id").alias("person_id"),
        F.count("*").alias("n_projects"),
        F.count_distinct("source").alias("n_sources"),
    )
    return totals.join(names, "person_key").select(
        "person_key", "person_id", "name", "spellings", "n_projects", "n_sources"
    )
