"""Fixtures applied to every corpus test."""

import pytest
from pyspark import cloudpickle


@pytest.fixture(autouse=True)
def executors_lack_the_library(monkeypatch):
    """Fail if a task pickles a ``panelrisk`` object from outside ``panelrisk.llm``.

    Local workers can import the library, but cluster executors cannot.
    """
    original_reducer = cloudpickle.Pickler.reducer_override

    def check_and_reduce(pickler, value):
        module = str(getattr(value, "__module__", ""))
        assert not module.startswith("panelrisk") or module.startswith(
            "panelrisk.llm"
        ), value
        return original_reducer(pickler, value)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", check_and_reduce)
