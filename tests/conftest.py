import os
from pathlib import Path

import pytest

from patronage.session import get_session
from tests import samples


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample data sets sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory) -> Path:
    return samples.write(tmp_path_factory.mktemp("shop"), **samples.build_small_shop())


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> Path:
    return samples.write(
        tmp_path_factory.mktemp("rough"), **samples.generate_dirty_shop(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    return samples.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def frame(spark):
    """Return a factory that builds an input table's raw DataFrame from column names and rows."""

    def create_df(table: str, columns: str, *rows: tuple):
        return spark.createDataFrame(
            samples.table(table, samples.records(columns, *rows))
        )

    return create_df
