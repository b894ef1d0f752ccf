import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from scholarloom.operators import partitioning
from scholarloom.sources.schemas import INPUT_SCHEMAS
from scholarloom.sources.workspace import SHARED_FOLDER_SETTING
from tests.support import append_rows, load_rows, write_skewed_copy_with_nulls

_LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Timestamps are timezone-naive, so results must not depend on this zone, which has a DST change in the data's range.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def tiny() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward(
    spark: SparkSession, sample: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_skewed_copy_with_nulls(sample, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force the large-table code paths by disabling small-group handling, broadcasts and partition coalescing."""
    monkeypatch.setattr(partitioning, "SMALL_GROUP_ROWS", 0)
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", -1)
    for setting, value in _LARGE_DATA_SETTINGS.items():
        spark.conf.set(setting, value)
    yield
    for setting in _LARGE_DATA_SETTINGS:
        spark.conf.unset(setting)


@pytest.fixture(params=["sample", "awkward"])
def tables(request: pytest.FixtureRequest) -> str:
    """Run a test on the sample tables, then on a skewed copy with nulls using the large-table code paths."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def source(spark: SparkSession, tmp_path) -> str:
    """Return an input directory path for the test to populate."""
    return str(tmp_path / "source")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def source_with_model(source: str, tiny: str) -> str:
    """Return an input directory containing the saved model, with all other tables empty."""
    for name in INPUT_SCHEMAS:
        append_rows(
            source,
            name,
            load_rows(tiny, name) if name.startswith(("saved", "token")) else [],
        )
    return source
