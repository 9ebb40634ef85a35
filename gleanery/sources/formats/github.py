"""The GitHub search API: the owner is the author, and files come from the root listing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.json_shapes import TEXT, Nullable
from gleanery.functions.json_values import array_at, document_array, if_string, text_at
from gleanery.functions.text import UNKNOWN_PERSON, default_if_empty
from gleanery.sources.formats.api_format import (
    ISO_DATE_LENGTH,
    UNKNOWN,
    ApiFormat,
    RecordFields,
)

# Placeholder values the API returns when it doesn't detect a license.
_NO_LICENSE_VALUES = ("NOASSERTION", "none", "")
_MAX_PAGE_SIZE = 30

_HIT_SCHEMA = {
    "name": TEXT,
    "description": Nullable(TEXT),
    "html_url": Nullable(TEXT),
    "language": Nullable(TEXT),
    "updated_at": TEXT,
    "license": Nullable({"spdx_id": Nullable(TEXT)}),
    "owner": {"login": Nullable(TEXT)},
    "topics": Nullable([TEXT]),
}


def _to_record(hit: Column) -> RecordFields:
    name = text_at(hit, "name", absent="")
    login = text_at(hit, "owner.login")
    license_id = text_at(hit, "license.spdx_id")
    topics = array_at(hit, "topics", "string")
    joined_topics = F.when(F.size(topics) > 0, F.array_join(topics, ", "))
    return RecordFields(
        title=name,
        description=F.coalesce(text_at(hit, "description"), F.lit("")),
        project_url=text_at(hit, "html_url", absent=""),
        doi=F.lit(""),
        upload_date=F.substring(
            text_at(hit, "updated_at", absent=""), 1, ISO_DATE_LENGTH
        ),
        language=default_if_empty(text_at(hit, "language"), UNKNOWN),
        license=F.when(~license_id.isin(*_NO_LICENSE_VALUES), license_id).otherwise(
            UNKNOWN
        ),
        license_imputed=F.lit(False),
        keywords_raw=F.coalesce(joined_topics, "query_string"),
        creators=F.array(text_at(hit, "owner.login", absent=UNKNOWN_PERSON)),
        files=F.array().cast("array<string>"),
        lookup_key=F.concat(
            default_if_empty(login, None), F.lit("/"), default_if_empty(name, None)
        ),
    )


def _extract_file_names(document: Column) -> Column:
    entries = document_array(document, "", "struct<name: variant, type: string>")
    files = F.filter(entries, lambda entry: entry["type"] == "file")
    return F.array_compact(F.transform(files["name"], if_string))


GITHUB = ApiFormat(
    "github",
    "items",
    "name",
    _HIT_SCHEMA,
    _to_record,
    _extract_file_names,
    _MAX_PAGE_SIZE,
)
