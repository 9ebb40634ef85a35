"""The Zenodo records API: HTML descriptions, inline files and full creator lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.json_shapes import TEXT, TEXT_OR_INTEGER, Nullable
from gleanery.functions.json_values import array_at, text_at, pluck_texts, value_at
from gleanery.functions.text import UNKNOWN_PERSON, default_if_empty, without_tags
from gleanery.sources.formats.api_format import (
    ASSUMED_LICENSE,
    DEFAULT_LANGUAGE,
    UNKNOWN,
    UNTITLED,
    ApiFormat,
    RecordFields,
)

_HIT_SCHEMA = {
    "id": Nullable(TEXT_OR_INTEGER),
    "files": [{"key": TEXT}],
    "metadata": {
        "title": TEXT,
        "description": TEXT,
        "doi": Nullable(TEXT),
        "publication_date": Nullable(TEXT),
        "language": Nullable(TEXT),
        "keywords": [TEXT],
        "creators": [{"name": Nullable(TEXT)}],
        # The license can be any JSON type; it is only validated when it is an object or an array.
        "license.id": Nullable(TEXT),
        "license[0]": {"id": Nullable(TEXT)},
    },
}


def _to_record(hit: Column) -> RecordFields:
    record_id = F.coalesce(text_at(hit, "id", absent=""), F.lit("None"))
    license_id = F.coalesce(
        value_at(hit, "metadata.license.id"), value_at(hit, "metadata.license[0].id")
    )
    declared_license = default_if_empty(license_id.try_cast("string"), UNKNOWN)
    return RecordFields(
        title=text_at(hit, "metadata.title", absent=UNTITLED),
        description=without_tags(text_at(hit, "metadata.description", absent="")),
        project_url=F.concat("repository_url", F.lit("record/"), record_id),
        doi=F.coalesce(text_at(hit, "metadata.doi"), F.lit("")),
        upload_date=text_at(hit, "metadata.publication_date", absent=""),
        language=text_at(hit, "metadata.language", absent=DEFAULT_LANGUAGE),
        license=F.nvl2(license_id, declared_license, F.lit(ASSUMED_LICENSE)),
        license_imputed=F.isnull(license_id),
        keywords_raw=F.array_join(array_at(hit, "metadata.keywords", "string"), ", "),
        creators=pluck_texts(hit, "metadata.creators", "name", absent=UNKNOWN_PERSON),
        files=pluck_texts(hit, "files", "key", absent="file"),
        lookup_key=F.lit(None).cast("string"),
    )


ZENODO = ApiFormat("zenodo", "hits.hits", "metadata.title", _HIT_SCHEMA, _to_record)
