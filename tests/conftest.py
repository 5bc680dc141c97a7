"""Fixtures shared by all tests."""

from contextlib import ExitStack

import pytest

from lakeward import build_session
from lakeward.folders import ScratchSpace
from tests.helpers import data_folder
from tests.model.lake import LakeModel
from tests.odd_lake import write_lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A zone with DST and a half-hour offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("lakeward-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def scratch(spark):
    with ScratchSpace(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config options for the duration of one test."""
    with ExitStack() as stack:

        def set_option(name, value):
            if (previous_value := spark.conf.get(name, None)) is not None:
                stack.callback(spark.conf.set, name, previous_value)
            stack.callback(spark.conf.unset, name)
            spark.conf.set(name, str(value))

        yield set_option


@pytest.fixture
def jobs_so_far(spark):
    """Return a function that counts the Spark jobs the session has started."""
    return spark._jsc.sc().dagScheduler().numTotalJobs


@pytest.fixture(scope="session")
def lake(tmp_path_factory):
    """Write the sample lake with added edge-case rows and return its reference model."""
    return LakeModel(
        write_lake(tmp_path_factory.mktemp("lake"), like=data_folder("sf0.01"))
    )
