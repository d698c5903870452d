"""Shared Spark session and archive fixtures."""

import os

import pytest

from pitchlake.catalog import queries
from pitchlake.session import build_session
from tests.support.archives import SampleArchive, write_archive
from tests.support.rough import generate_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(spark, samples_dir):
    """A realistic archive with the provider's typical data quality issues."""
    return SampleArchive(spark, f"{samples_dir}/sf0.01")


@pytest.fixture(scope="session")
def rough(spark, tmp_path_factory):
    """A small synthetic archive in which any value may be missing, duplicated or conflicting."""
    return SampleArchive(
        spark,
        write_archive(
            tmp_path_factory.mktemp("rough"), **generate_dirty_tables(seed=1)
        ),
    )


@pytest.fixture(scope="session", params=["sample", "rough"])
def archive(request):
    """Parametrize over both archives. A full test run needs every query result, so those are precomputed together."""
    selected_archive = request.getfixturevalue(request.param)
    if request.session.testscollected > 2 * len(queries()):
        selected_archive.run_all_queries()
    return selected_archive


@pytest.fixture
def archive_of(spark, tmp_path_factory):
    """A factory that builds an archive from rows given per table; unspecified tables are empty."""
    return lambda **tables: SampleArchive(
        spark, write_archive(tmp_path_factory.mktemp("archive"), **tables)
    )
