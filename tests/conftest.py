from __future__ import annotations

import pytest
from hypothesis import HealthCheck, settings

from hourloom.session import build_session
from hourloom.warehouse import Warehouse
from tests.dirty_data import DirtyDataGenerator
from tests.support import write_landing

settings.register_profile(
    "spark",
    max_examples=25,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The tests run many tiny plans, for which the JVM's optimizing JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # Use a large UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def dirty_landing(spark, tmp_path_factory):
    return write_landing(
        tmp_path_factory.mktemp("dirty"), **DirtyDataGenerator(3).tables()
    )


@pytest.fixture(scope="session")
def empty_landing(spark, tmp_path_factory):
    return write_landing(
        tmp_path_factory.mktemp("empty"),
        sync_manifest=DirtyDataGenerator(3).tables()["sync_manifest"],
    )
