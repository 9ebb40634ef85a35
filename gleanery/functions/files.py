"""Column expressions for file names: extension, file class, project type and placeholder names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.text import is_filled

# Project files of qualitative data analysis (QDA) software.
ANALYSIS_EXTENSIONS = tuple("atlproj f4p max mx mx24 nud nvp qda qde qdpx refi".split())
# Documents, recordings, images and spreadsheets that contain the primary research data.
PRIMARY_EXTENSIONS = tuple(
    "csv doc docx jpeg jpg mp3 mp4 odt pdf png rtf tsv txt wav xls xlsx".split()
)
# Formats that can be inferred from a code repository's name or description, in priority order.
HINTED_EXTENSIONS = ("qdpx", "pdf", "docx", "txt", "csv")

ANALYSIS_DATA = "ANALYSIS_DATA"
PRIMARY_DATA = "PRIMARY_DATA"
ADDITIONAL_DATA = "ADDITIONAL_DATA"

QDA_PROJECT = "QDA_PROJECT"
QD_PROJECT = "QD_PROJECT"
OTHER_PROJECT = "OTHER_PROJECT"
NOT_A_PROJECT = "NOT_A_PROJECT"


@dataclass(frozen=True)
class FileKinds:
    """Extensions of analysis and primary data files, lowercase and without the leading dot."""

    analysis: tuple[str, ...] = ANALYSIS_EXTENSIONS
    primary: tuple[str, ...] = PRIMARY_EXTENSIONS


DEFAULT_FILE_KINDS = FileKinds()


def file_names(files: Column | str) -> Column:
    """Remove null elements from the array; a null array becomes empty."""
    return F.coalesce(F.array_compact(files), F.array())


def extension(name: Column | str) -> Column:
    """Return the lowercased extension of the last path segment, or '' if it has none.

    Leading dots don't start an extension, so `.nvp` has none.
    """
    has_extension = F.substring_index(name, "/", -1).rlike(r"[^.]\.")
    return F.when(has_extension, F.lower(F.substring_index(name, ".", -1))).otherwise(
        ""
    )


def file_class(file_extension: Column, kinds: FileKinds = DEFAULT_FILE_KINDS) -> Column:
    """Classify an extension as analysis, primary or additional data."""
    return (
        F.when(file_extension.isin(*kinds.analysis), ANALYSIS_DATA)
        .when(file_extension.isin(*kinds.primary), PRIMARY_DATA)
        .otherwise(ADDITIONAL_DATA)
    )


def file_classes(files: Column | str, kinds: FileKinds = DEFAULT_FILE_KINDS) -> Column:
    """Return the file class of each non-null name in an array of file names."""
    extensions = F.transform(file_names(files), extension)
    return F.transform(
        extensions, lambda file_extension: file_class(file_extension, kinds)
    )


def project_type(classes: Column | str) -> Column:
    """Derive a project's type from the highest-priority class among its file classes."""
    return (
        F.when(F.array_contains(classes, ANALYSIS_DATA), QDA_PROJECT)
        .when(F.array_contains(classes, PRIMARY_DATA), QD_PROJECT)
        .when(F.size(classes) > 0, OTHER_PROJECT)
        .otherwise(NOT_A_PROJECT)
    )


def placeholder_file(
    api_format: Column, doi: Column, title: Column, description: Column
) -> Column:
    """Return a placeholder file name for a dataset whose source lists no files."""
    text = F.lower(F.concat_ws(" ", title, description))
    inferred_names = [
        F.when(text.contains(ext), f"data.{ext}") for ext in HINTED_EXTENSIONS
    ]
    archive_name = F.concat(F.substring_index(doi, "/", -1), F.lit(".zip"))
    return (
        F.when(api_format == "github", F.coalesce(*inferred_names, F.lit("README.md")))
        .when((api_format == "zenodo") & is_filled(doi), archive_name)
        .otherwise("dataset.zip")
    )
