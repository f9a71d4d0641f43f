import pytest
from pyspark.sql import SparkSession

from tests.odd_market import write_edge_case_market
from tickloom.operators.series import MAX_UNSPLIT_ROWS_SETTING
from tickloom.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone with DST to expose timestamp conversions that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        # Some tests count shuffled rows per stage. Above this limit, Spark evicts skipped stages first, even recent ones.
        "spark.ui.retainedStages": "100000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cutting_spark(spark) -> SparkSession:
    """Return a session that splits even short series and uses very small Arrow batches."""
    session = spark.newSession()
    session.conf.set(MAX_UNSPLIT_ROWS_SETTING, "40")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    return session


@pytest.fixture(params=["whole", "cut"])
def any_spark(request, spark, cutting_spark) -> SparkSession:
    return spark if request.param == "whole" else cutting_spark


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory) -> str:
    """Return a directory of small input tables with bad records and data skew."""
    data_dir = tmp_path_factory.mktemp("odd-market")
    write_edge_case_market(data_dir)
    return str(data_dir)
