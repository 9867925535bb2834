"""Fixtures for the corpus operators."""

import pytest

from platewise.llm import shuffles


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test once with broadcast joins and once with shuffle joins, forced by a broadcast threshold of zero."""
    if request.param == "shuffled":
        monkeypatch.setattr(shuffles, "MAX_BROADCAST_BYTES", 0)
