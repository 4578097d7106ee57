"""Shared pytest fixtures: the Spark session, test datasets and fault injection."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from aqcast.session import build_session
from aqcast.sources.store import Table
from tests.builders import write_tables
from tests.rough_data import generate_dirty_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A session whose time zone has a DST change within the test data; results must not change."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Rome",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The root directory of the sample tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Sample tables with a typical proportion of dirty records."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small tables in which every kind of data quality issue is frequent."""
    return write_tables(tmp_path_factory.mktemp("rough"), **generate_dirty_tables())


@pytest.fixture
def stopping(monkeypatch: pytest.MonkeyPatch) -> Callable[..., AbstractContextManager]:
    """Inject a job failure after a table's files are written but before they are committed.

    ``with stopping("forecasts", after=1)`` lets one commit to that table succeed first.
    """
    original_staged = Table.staged

    @contextmanager
    def fail_before_commit(name: str, after: int = 0) -> Iterator[None]:
        @contextmanager
        def failing_staged(table: Table, commit_id: str) -> Iterator[str]:
            with original_staged(table, commit_id) as staging_dir:
                yield staging_dir
                if table.path.endswith(f"/{name}") and len(table.commits()) >= after:
                    raise RuntimeError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Table, "staged", failing_staged)
            yield

    return fail_before_commit
