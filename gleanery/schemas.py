"""Schema definitions and validation for every table the library reads or writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_LONG = LongType()
_TIMESTAMP_NTZ = TimestampNTZType()


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def _required_field(name: str, data_type: DataType = _STRING) -> StructField:
    return StructField(name, data_type, nullable=False)


def _optional_field(name: str, data_type: DataType = _STRING) -> StructField:
    return StructField(name, data_type, nullable=True)


def _child_table_schema(*fields: StructField) -> StructType:
    return StructType(
        [_required_field("id", _LONG), _required_field("project_id", _LONG), *fields]
    )


REPLIES_SCHEMA = StructType(
    [
        _required_field("response_id", _LONG),
        _required_field("source"),
        _required_field("kind"),
        _optional_field("query_string"),
        _optional_field("lookup_key"),
        _optional_field("status", IntegerType()),
        _optional_field("body"),
        _required_field("fetched_at", _TIMESTAMP_NTZ),
    ]
)

STAGED_RECORDS_SCHEMA = StructType(
    [
        _required_field("record_id", _LONG),
        _required_field("source"),
        _required_field("repository_id", _LONG),
        _required_field("repository_url"),
        _required_field("query_string"),
        _required_field("fetched_at", _TIMESTAMP_NTZ),
        _required_field("title"),
        _optional_field("description"),
        _optional_field("project_url"),
        _optional_field("doi"),
        _optional_field("upload_date"),
        _optional_field("language"),
        _optional_field("license"),
        _optional_field("keywords_raw"),
        _optional_field("files", ArrayType(_STRING)),
        _optional_field(
            "creators",
            ArrayType(StructType([_optional_field("name"), _optional_field("role")])),
        ),
    ]
)

PROJECTS_SCHEMA = StructType(
    [
        _required_field("id", _LONG),
        _required_field("query_string"),
        _required_field("repository_id", _LONG),
        _required_field("repository_url"),
        _optional_field("project_url"),
        _required_field("version"),
        _required_field("type"),
        _required_field("primary_class"),
        _optional_field("secondary_class"),
        _required_field("class"),
        _required_field("title"),
        _required_field("description"),
        _optional_field("language"),
        _required_field("doi"),
        _optional_field("upload_date"),
        _required_field("download_date", _TIMESTAMP_NTZ),
        _required_field("download_repository_folder"),
        _required_field("download_project_folder"),
        _required_field("download_version_folder"),
        _required_field("download_method"),
    ]
)

CHILD_TABLE_SCHEMAS = {
    "project_files": _child_table_schema(
        _required_field("class"),
        _required_field("file_name"),
        _required_field("file_type"),
        _required_field("status"),
    ),
    "project_licenses": _child_table_schema(_required_field("license")),
    "project_keywords": _child_table_schema(_required_field("keyword")),
    "person_roles": _child_table_schema(
        _optional_field("name"), _required_field("role")
    ),
}

CATALOG_SCHEMAS = {"projects": PROJECTS_SCHEMA, **CHILD_TABLE_SCHEMAS}
# The project key column of each catalog table.
PROJECT_KEYS = {
    "projects": ("id",),
    **dict.fromkeys(CHILD_TABLE_SCHEMAS, ("project_id",)),
}

SETTINGS_SCHEMAS = {
    "harvest_sources": StructType(
        [
            _required_field("source_ord", _LONG),
            _required_field("source"),
            _required_field("repository_id", _LONG),
            _required_field("repository_url"),
            _required_field("api_format"),
        ]
    ),
    "search_terms": StructType(
        [
            _required_field("source"),
            _required_field("query_string"),
            _required_field("term_ord", _LONG),
        ]
    ),
    "class_rules": StructType(
        [
            _required_field("rule_ord", _LONG),
            _required_field("division"),
            _required_field("cues", ArrayType(_STRING)),
        ]
    ),
    "industry_divisions": StructType(
        [
            _required_field("division"),
            _required_field("section"),
            _required_field("name"),
        ]
    ),
}

TABLE_SCHEMAS = {
    "api_responses": REPLIES_SCHEMA,
    "staged_records": STAGED_RECORDS_SCHEMA,
    **CATALOG_SCHEMAS,
    "project_notes": _child_table_schema(_optional_field("note")),
    **SETTINGS_SCHEMAS,
}

# The five catalog tables, keyed by table name.
Catalog = dict[str, DataFrame]


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select the table's declared columns in schema order, or raise `SchemaMismatchError`."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in TABLE_SCHEMAS[table_name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")
    return df.select(*TABLE_SCHEMAS[table_name].names)


def enforce_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Apply `conform_to_schema` and add checks that fail the job on a null in a required column."""
    not_null_template = (
        "coalesce(`{name}`, raise_error('{table}.{name} must not be null')) AS `{name}`"
    )
    return conform_to_schema(df, table_name).selectExpr(
        *(
            (
                field.name
                if field.nullable
                else not_null_template.format(table=table_name, name=field.name)
            )
            for field in TABLE_SCHEMAS[table_name]
        )
    )
