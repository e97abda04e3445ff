"""Session fixture that splits small tables across partitions and Arrow batches to mimic scale."""

import pytest


@pytest.fixture(scope="session")
def session(spark):
    test_session = spark.newSession()
    test_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    test_session.conf.set("spark.sql.shuffle.partitions", "3")
    test_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return test_session
