"""Harvest configuration tables: sources, search terms, classification rules and taxonomy."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.files import DEFAULT_FILE_KINDS, FileKinds
from gleanery.schemas import SETTINGS_SCHEMAS, conform_to_schema
from gleanery.sizing import collect_settings
from gleanery.sources.formats import FORMATS, ApiFormat
from gleanery.sources.tables import create_literal_table, read_table, table_path


@dataclass(frozen=True)
class HarvestPlan:
    """The sources to harvest, their search terms, and the API formats to parse.

    An unfiltered plan (`is_whole`) also accounts for failed replies from unlisted sources. A plan
    filtered by format or source skips all other replies without parsing them.
    """

    sources: DataFrame
    terms: DataFrame
    formats: tuple[ApiFormat, ...] = tuple(FORMATS.values())
    is_whole: bool = True

    def for_formats(self, *formats: ApiFormat) -> HarvestPlan:
        """Return the plan filtered to sources that use one of the given API formats."""
        predicate = F.col("api_format").isin([api.name for api in formats])
        return replace(
            self,
            sources=self.sources.filter(predicate),
            formats=formats,
            is_whole=False,
        )

    def for_sources(self, names: Iterable[str]) -> HarvestPlan:
        """Return the plan filtered to the named sources."""
        predicate = F.col("source").isin(list(names))
        return replace(self, sources=self.sources.filter(predicate), is_whole=False)

    def searches(self) -> DataFrame:
        """Return the plan's (`source`, `query_string`) pairs."""
        return self.terms.join(self.sources, "source", "left_semi").select(
            "source", "query_string"
        )


@dataclass(frozen=True)
class ClassificationRule:
    """A rule that assigns `division` to text containing any of the keywords in `cues`."""

    rule_ord: int
    division: str
    cues: tuple[str, ...]


@dataclass(frozen=True)
class ClassificationScheme:
    """Classifier configuration: rules in precedence order, taxonomy and file type categories."""

    rules: tuple[ClassificationRule, ...]
    divisions: DataFrame
    file_kinds: FileKinds = DEFAULT_FILE_KINDS


def build_ordered_rules(class_rules: DataFrame) -> tuple[ClassificationRule, ...]:
    """Collect the rules sorted by `rule_ord`, dropping null, empty and duplicate cues."""
    rows = sorted(
        collect_settings(class_rules, "class rules"), key=lambda row: row.rule_ord
    )
    return tuple(
        ClassificationRule(
            row.rule_ord,
            row.division,
            tuple(dict.fromkeys(cue for cue in row.cues if cue)),
        )
        for row in rows
    )


def read_plan(spark: SparkSession, folder: str) -> HarvestPlan:
    """Read the harvest plan from a folder's `harvest_sources` and `search_terms` tables."""
    return HarvestPlan(
        read_table(spark, folder, "harvest_sources"),
        read_table(spark, folder, "search_terms"),
    )


def read_rules(spark: SparkSession, folder: str) -> tuple[ClassificationRule, ...]:
    """Read the classification rules from a folder's `class_rules` table."""
    return build_ordered_rules(read_table(spark, folder, "class_rules"))


def read_scheme(spark: SparkSession, folder: str) -> ClassificationScheme:
    """Read the scheme from a folder's `class_rules` and `industry_divisions` tables."""
    return ClassificationScheme(
        read_rules(spark, folder), read_table(spark, folder, "industry_divisions")
    )


def write_settings(
    plan: HarvestPlan, scheme: ClassificationScheme, folder: str
) -> None:
    """Write the four settings tables to a folder, failing if any of them already exists."""
    rules_df = create_literal_table(
        plan.sources.sparkSession,
        map(astuple, scheme.rules),
        SETTINGS_SCHEMAS["class_rules"],
    )
    tables = (plan.sources, plan.terms, rules_df, scheme.divisions)
    for name, df in zip(SETTINGS_SCHEMAS, tables, strict=True):
        conform_to_schema(df, name).hint("rebalance").write.parquet(
            table_path(folder, name)
        )
