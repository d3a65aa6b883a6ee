"""Fixtures shared by all tests."""

import contextlib
import os
from pathlib import Path

import pytest

from tests import samples
from tillmark.operators.churn import churn_dataset
from tillmark.operators.cleaning import clean_transactions
from tillmark.operators.features import customer_features
from tillmark.queries import inputs
from tillmark.runtime import build_session, materialize


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving time, which must not affect any result.

    The session starts in an empty directory so that, as on a cluster, its workers cannot import the library.
    """
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "8g",
    }
    with contextlib.chdir(tmp_path_factory.mktemp("session")):
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable shuffle partition coalescing so that small inputs are partitioned like large ones."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the generated datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def transactions(spark, data_root):
    """Return cleaned transaction lines for about 1,400 customers."""
    return materialize(inputs.transactions(spark, str(data_root / "sf0.01")))


@pytest.fixture(scope="session")
def customers(transactions):
    """Return customer features computed from the ``transactions`` fixture."""
    return materialize(customer_features(transactions))


@pytest.fixture(scope="session")
def churn_data(transactions):
    """Return churn training data built from the ``transactions`` fixture."""
    return materialize(churn_dataset(transactions))


@pytest.fixture(scope="session")
def small_shop(spark):
    """Return cleaned transaction lines for a dataset small enough to verify by hand."""
    return materialize(
        clean_transactions(samples.create_lines_df(spark, samples.SMALL_SHOP))
    )
