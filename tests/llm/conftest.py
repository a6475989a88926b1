import pytest

from tests.helpers import settings


@pytest.fixture
def many_small_tasks(spark, monkeypatch, no_broadcast):
    """Simulate a cluster: disable broadcasts and partition coalescing, and make groups span Arrow batches."""
    monkeypatch.setattr("cohortloom.llm.tables.MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr("cohortloom.llm.batches.SLICE_BYTES", 3000)
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    }
    with settings(spark, conf_overrides):
        yield
