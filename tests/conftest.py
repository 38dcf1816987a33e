"""Shared fixtures for the Spark session and the input tables.

``TEST_DATA_DIR`` points to the folder of sample tables. ``--tables`` selects the datasets for the job comparison tests:
any of its subfolders, ``built`` for small generated edge-case tables, ``built-N`` for those tables generated with
seed N, or ``empty``.
"""

import os
from pathlib import Path

import pytest

from screenlens.session import build_session
from tests.support.odd_tables import build_edge_case_tables
from tests.support.tables import Tables


def sample_tables(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables.",
            pytrace=False,
        )
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / name)


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="built", help="comma-separated sets of input tables"
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("screenlens tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def built(tmp_path_factory):
    return Tables.write(tmp_path_factory.mktemp("built"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory):
    if request.param == "built":
        return request.getfixturevalue("built")
    if request.param.startswith("built-"):
        return Tables.write(
            tmp_path_factory.mktemp("built"),
            **build_edge_case_tables(int(request.param.removeprefix("built-"))),
        )
    if request.param == "empty":
        return Tables.write(tmp_path_factory.mktemp("empty"))
    return sample_tables(request.param)


@pytest.fixture
def make_tables(tmp_path_factory):
    """Return a factory that writes row tuples to a new folder of input tables. Unspecified tables are empty."""
    return lambda **rows_by_table: Tables.write(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(overrides):
        for key, value in overrides.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def batch_bytes(spark, monkeypatch, tmp_path):
    """Record ``mapInArrow`` batch sizes in bytes. Return a function that lists them by direction, ``in`` or ``out``."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def record_sizes(batches, direction):
        for batch in batches:
            with open(tmp_path / direction, "a") as size_log:
                size_log.write(f"{batch.nbytes}\n")
            yield batch

    def map_in_arrow_spy(df, func, schema):
        return original_map_in_arrow(
            df,
            lambda batches: record_sizes(func(record_sizes(batches, "in")), "out"),
            schema,
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    return lambda direction: list(map(int, (tmp_path / direction).read_text().split()))
