import pytest

from tallyhouse.operators import lookup


@pytest.fixture
def without_broadcasts(monkeypatch, configure):
    """Disable broadcast joins to exercise the join strategies used for large tables."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
