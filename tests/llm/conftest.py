"""Shared fixtures for the corpus operator tests."""

import pytest

from peerbench.operators import joins, skew


@pytest.fixture
def as_if_large(monkeypatch, set_conf):
    """Force large-table code paths on small inputs: shuffle joins, salting and many tasks."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(skew, "MIN_ROWS", 1)
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
