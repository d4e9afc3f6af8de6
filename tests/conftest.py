import os
from pathlib import Path

import hypothesis
import pytest

from hazeline.schemas import INPUT_SCHEMAS
from hazeline.session import build_session
from hazeline.sources.lake import Lake
from tests.awkward_data import awkward_tables
from tests.support import write_inputs

# Each example runs Spark jobs, so use a small, deterministic set of examples.
hypothesis.settings.register_profile(
    "spark", max_examples=12, deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("spark")

# The tables are tiny, so the JVM's optimising compiler would cost more than it saves.
JVM_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_JIT_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # This zone's half-hour UTC offset and March DST transition must not affect results.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write input tables that are all empty except for the city and advisory lookups."""
    lookup_tables = {
        name: awkward_tables()[name] for name in ("city_centroids", "health_advisories")
    }
    return write_inputs(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(INPUT_SCHEMAS, ()) | lookup_tables
    )
