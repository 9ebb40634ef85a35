"""Supported repository API formats. To add one, create a module and register it here."""

from gleanery.sources.formats.api_format import ApiFormat, RecordFields
from gleanery.sources.formats.dataverse import DATAVERSE
from gleanery.sources.formats.github import GITHUB
from gleanery.sources.formats.zenodo import ZENODO

FORMATS = {api.name: api for api in (ZENODO, DATAVERSE, GITHUB)}

__all__ = ["DATAVERSE", "FORMATS", "GITHUB", "ZENODO", "ApiFormat", "RecordFields"]
