from __future__ import annotations

import re

import pytest
from pyspark.serializers import CloudPickleSerializer


@pytest.fixture(autouse=True)
def tasks_travel_whole(monkeypatch):
    """Assert that pickled tasks reference only `ratemill.llm` modules, as executors may lack the rest of the library."""
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, task):
        pickled = original_dumps(serializer, task)
        assert not re.findall(rb"ratemill\.(?!llm)\w+", pickled)
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
