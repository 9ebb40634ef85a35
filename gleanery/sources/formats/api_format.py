"""Shared types and defaults for describing a repository API's response format."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column

from gleanery.functions.json_shapes import Shape

UNTITLED = "Untitled"
DEFAULT_LANGUAGE = "en"
# Imputed when an open-access repository omits the license. Flagged because it grants no rights.
ASSUMED_LICENSE = "CC-BY"
UNKNOWN = "unknown"
ISO_DATE_LENGTH = len("yyyy-MM-dd")


class RecordFields(NamedTuple):
    """The normalized columns that every format maps a search hit to."""

    title: Column
    description: Column
    project_url: Column
    doi: Column
    upload_date: Column
    language: Column
    license: Column
    license_imputed: Column
    keywords_raw: Column
    creators: Column
    files: Column
    lookup_key: Column


@dataclass(frozen=True, eq=False)
class ApiFormat:
    """The response structure and field mapping of one API.

    `hits_path` is the JSON path to the hits in a search page; `title_path` to the title in a hit.
    `to_record` maps a hit that matches `hit_shape`, and may also reference its page's columns.
    `listed_files` extracts file names from a listing, for APIs that return files separately.
    `max_page_size` is the maximum number of hits the harvester may request per page.
    """

    name: str
    hits_path: str
    title_path: str
    hit_shape: Shape
    to_record: Callable[[Column], RecordFields]
    listed_files: Callable[[Column], Column] | None = None
    max_page_size: int | None = None
