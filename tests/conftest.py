from __future__ import annotations

import pytest

from onefold.graph import components
from onefold.operators import slots
from onefold.session import build_session
from onefold.sources import store
from onefold.sources.inputs import Inputs
from tests import samples
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("onefold-tests", "local[*]", **settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def scenario(tmp_path_factory) -> str:
    """Input directory with a few businesses whose expected entity resolution is known."""
    return write_tables(tmp_path_factory.mktemp("scenario"), samples.SCENARIO)


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Input directory with nulls, duplicates, ties, transitive matches and skewed keys."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), samples.generate_dirty_tables(seed=1)
    )


@pytest.fixture
def make_inputs(spark, tmp_path_factory):
    """Factory that builds ``Inputs`` from rows, using the default rules unless overridden."""

    def build_inputs(**tables) -> Inputs:
        folder = write_tables(tmp_path_factory.mktemp("inputs"), samples.RULES | tables)
        return Inputs.from_parquet(spark, folder)

    return build_inputs


@pytest.fixture
def table_store(spark, tmp_path) -> store.TableStore:
    return store.TableStore(spark, str(tmp_path / "store"))
