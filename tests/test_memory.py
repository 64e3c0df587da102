import numpy as np
import pytest
from tests.support import settings, write_table
from vitalgrid import session

ARROW_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def plain_session(spark):
    """Yield the Spark session with the Arrow batch byte limit unset."""
    with settings(spark, {ARROW_MAX_BATCH_BYTES_KEY: "64m"}):
        spark.conf.unset(ARROW_MAX_BATCH_BYTES_KEY)
        yield spark


def test_default_arrow_batch_limit_does_not_override_existing_config(spark):
    with settings(spark, {ARROW_MAX_BATCH_BYTES_KEY: "9m"}):
        session.set_default_arrow_batch_limit(spark)
        assert spark.conf.get(ARROW_MAX_BATCH_BYTES_KEY) == "9m"
