import os
import re
from pathlib import Path

import pytest

from stockpot.operators.partitioning import SMALL_INPUT_SETTING
from stockpot.session import build_session
from stockpot.storage import session_settings
from tests import odd_tables
from tests.support import Dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Most tests run many jobs over a few rows, so compilation takes longer than execution.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
            "spark.sql.ui.explainMode": "simple",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shared_tables():
    """Root directory of the shared test datasets, one per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(shared_tables):
    """The smallest shared test dataset."""
    return Dataset(shared_tables / "sf0.001")


@pytest.fixture(scope="session")
def data(shared_tables):
    """A shared test dataset large enough to contain every kind of data quality issue."""
    return Dataset(shared_tables / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory, tiny):
    """A small handcrafted dataset of edge cases."""
    return odd_tables.build(tmp_path_factory.mktemp("odd") / "tables", tiny)


@pytest.fixture(params=["data", "odd"])
def tables(request):
    """Run a test on the shared dataset with codegen enabled, and on the edge-case dataset with large-input plans."""
    request.getfixturevalue("compiled" if request.param == "data" else "as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def own(tmp_path):
    """An empty dataset for a test to populate."""
    return Dataset.empty(tmp_path / "tables")


@pytest.fixture
def output(tmp_path):
    """Output directory for a job's results."""
    return str(tmp_path / "output")


@pytest.fixture
def last_stored(spark, caplog):
    """Return a function that reads the named pixel table from its most recently logged output path."""
    caplog.set_level("INFO", "stockpot")
    return lambda name: spark.read.parquet(
        re.findall(rf"Stored (.*/{name}/v\d+)", caplog.text)[-1]
    )


@pytest.fixture
def compiled(spark):
    """Enable code generation, matching Spark's defaults."""
    with session_settings(
        spark,
        {
            "spark.sql.codegen.wholeStage": "true",
            "spark.sql.codegen.factoryMode": "FALLBACK",
        },
    ):
        yield


@pytest.fixture
def as_if_large(spark):
    """Force large-input query plans: hot keys are salted and automatic broadcast joins are disabled."""
    with session_settings(
        spark, {SMALL_INPUT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
