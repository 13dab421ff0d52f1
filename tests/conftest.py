"""Fixtures shared by all tests."""

from __future__ import annotations

import os

import pytest

from tests.odd_tables import write_tables
from tillhouse import Lake, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillhouse-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # Skipping checksum sidecar files makes small table writes twice as fast.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session", params=["given", "odd", "empty"])
def any_data_dir(request, tmp_path_factory):
    """Return a data directory, parametrized over the provided, edge-case and empty tables."""
    if request.param == "given":
        return request.getfixturevalue("data_dir")
    return write_tables(
        tmp_path_factory.mktemp(request.param), empty=request.param == "empty"
    )


@pytest.fixture
def lake(tmp_path):
    return Lake.under(str(tmp_path / "lake"))
