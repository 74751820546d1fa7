"""Check in every test that code serialised for executors does not require this package to be installed."""

from __future__ import annotations

from types import FunctionType

import pytest
from pyspark import cloudpickle


@pytest.fixture(autouse=True)
def tasks_import_nothing_from_the_library(monkeypatch):
    original_reducer = cloudpickle.Pickler.reducer_override

    def checked_reducer(pickler, obj):
        reduce_value = original_reducer(pickler, obj)
        if reduce_value is NotImplemented and isinstance(obj, (type, FunctionType)):
            assert not obj.__module__.startswith(
                "earshot"
            ), f"A task would have to import {obj}"
        return reduce_value

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", checked_reducer)
