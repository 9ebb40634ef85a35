"""The Dataverse search API: first author only, and files in a separate listing per dataset."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.json_shapes import TEXT, Nullable
from gleanery.functions.json_values import (
    array_at,
    document_array,
    if_string,
    text_at,
    value_at,
)
from gleanery.functions.text import UNKNOWN_PERSON, default_if_empty, is_filled
from gleanery.sources.formats.api_format import (
    ASSUMED_LICENSE,
    ISO_DATE_LENGTH,
    DEFAULT_LANGUAGE,
    UNKNOWN,
    UNTITLED,
    ApiFormat,
    RecordFields,
)

_HIT_SCHEMA = {
    "name": TEXT,
    "description": Nullable(TEXT),
    "url": Nullable(TEXT),
    "global_id": Nullable(TEXT),
    "published_at": TEXT,
    "license": Nullable(TEXT),
    "subjects": [TEXT],
    "authors": Nullable([Nullable(TEXT)]),
}


def _to_record(hit: Column) -> RecordFields:
    global_id = text_at(hit, "global_id")
    return RecordFields(
        title=text_at(hit, "name", absent=UNTITLED),
        description=F.coalesce(text_at(hit, "description"), F.lit("")),
        project_url=text_at(hit, "url", absent=""),
        doi=F.coalesce(global_id, F.lit("")),
        upload_date=F.substring(
            text_at(hit, "published_at", absent=""), 1, ISO_DATE_LENGTH
        ),
        language=F.lit(DEFAULT_LANGUAGE),
        license=default_if_empty(
            text_at(hit, "license", absent=ASSUMED_LICENSE), UNKNOWN
        ),
        license_imputed=F.isnull(value_at(hit, "license")),
        keywords_raw=F.array_join(array_at(hit, "subjects", "string"), ", "),
        creators=F.array(text_at(hit, "authors[0]", absent=UNKNOWN_PERSON)),
        files=F.array().cast("array<string>"),
        lookup_key=default_if_empty(global_id, None),
    )


def _extract_file_names(document: Column) -> Column:
    entries = document_array(
        document,
        "data.latestVersion.files",
        "struct<dataFile: struct<filename: variant>>",
    )
    return F.filter(F.transform(entries["dataFile"]["filename"], if_string), is_filled)


DATAVERSE = ApiFormat(
    "dataverse", "data.items", "name", _HIT_SCHEMA, _to_record, _extract_file_names
)
