"""Registry of streaming jobs, with a common interface for creating their writers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gleanery.settings import ClassificationScheme, HarvestPlan
from gleanery.streaming import catalog, monitors, pairing, records


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job's function, its input table and the names of the settings it requires."""

    function: Callable[..., DataStreamWriter]
    table: str
    takes: tuple[str, ...] = ()

    def writer(
        self,
        stream: DataFrame,
        plan: HarvestPlan,
        scheme: ClassificationScheme,
        folder: str,
    ) -> DataStreamWriter:
        """Create the job's writer for a stream of its input table."""
        settings = {"plan": plan, "scheme": scheme}
        return self.function(
            stream, folder=folder, **{name: settings[name] for name in self.takes}
        )


STREAMING_JOBS = {
    "catalog": StreamingJob(
        catalog.ingest_into_catalog, "api_responses", ("plan", "scheme")
    ),
    "listings": StreamingJob(pairing.pair_listings, "api_responses", ("plan",)),
    "health": StreamingJob(monitors.track_source_health, "api_responses"),
    "activity": StreamingJob(monitors.track_source_activity, "api_responses"),
    "datasets": StreamingJob(records.track_datasets, "staged_records"),
    "classes": StreamingJob(records.track_class_counts, "staged_records", ("scheme",)),
}
