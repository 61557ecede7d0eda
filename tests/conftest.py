"""Shared fixtures for the Spark session and test input data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession

from starwright.operators.audit import AuditedTable
from starwright.session import build_session
from tests import odd_marketplace
from tests.support import to_arrow_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "starwright tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of generated marketplace tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small marketplace tables in which most rows have data quality issues."""
    return odd_marketplace.write(
        tmp_path_factory.mktemp("odd"), odd_marketplace.tables()
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty marketplace tables."""
    return odd_marketplace.write(
        tmp_path_factory.mktemp("empty"), {name: [] for name in odd_marketplace.SCHEMAS}
    )


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[str, Sequence], DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows. Single-column rows may be scalars."""
    return lambda schema, rows: spark.createDataFrame(
        to_arrow_table(schema, rows), schema
    )


@pytest.fixture(scope="session")
def audited(frame: Callable[[str, Sequence], DataFrame]) -> Callable[..., AuditedTable]:
    """Return a factory that builds an audited table with its first column as the business key."""

    def make_audited_table(
        schema: str, rows: Sequence, name: str = "T"
    ) -> AuditedTable:
        df = frame(schema, rows)
        return AuditedTable.of(df, name, df.columns[:1])

    return make_audited_table
