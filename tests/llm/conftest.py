from io import BytesIO
from types import FunctionType

import pytest
from pyspark import cloudpickle

from gleanery import sizing


@pytest.fixture
def without_broadcasts(as_if_large, monkeypatch):
    """Force the code paths for tables that are too large to broadcast."""
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", -1)


class _LibraryImportGuard(cloudpickle.Pickler):
    def reducer_override(self, value):
        if isinstance(value, (FunctionType, type)):
            module_parts = value.__module__.split(".")
            assert (
                module_parts[0] != "gleanery" or module_parts[1] == "llm"
            ), f"executors would need {value}"
        return super().reducer_override(value)


@pytest.fixture(autouse=True)
def task_code_travels_whole(monkeypatch):
    """Fail if pickled task code needs to import the package, which executors may not have installed."""

    def dumps(value, protocol=None):
        _LibraryImportGuard(buffer := BytesIO(), protocol).dump(value)
        return buffer.getvalue()

    monkeypatch.setattr(cloudpickle, "dumps", dumps)
