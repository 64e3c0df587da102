import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests import ward
from tests.support import get_query_plan, settings, write_files
from vitalgrid.operators import planning
from vitalgrid.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            # Use only the C1 JIT compiler: the test tables are too small for C2 optimization to pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with daylight saving time to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Force distributed query plans by treating every table as too large for a single task."""
    monkeypatch.setattr(planning, "ALWAYS_SMALL_BYTES", -1)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Parametrize a test over the small-table and large-table query plans."""
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the query plan of every DataFrame written during the test, including intermediate results."""
    plans = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        plans.append(get_query_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return plans


@pytest.fixture
def ward_dir(tmp_path) -> str:
    return write_files(tmp_path / "ward", ward.HOURLY_FILES)
