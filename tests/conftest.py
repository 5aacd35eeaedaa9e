from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from markwise import session
from markwise.functions import skew
from markwise.sources.scratch import Scratch
from tests import messy_school
from tests.support import NO_BROADCAST, configured


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = session.STARTUP_SETTINGS | {
        "spark.driver.memory": "6g",
        # The tests run thousands of short stages, for which the optimizing JIT compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session's time zone.
        "spark.sql.session.timeZone": "Asia/Shanghai",
    }
    # Retry failed tasks, as a cluster would.
    spark = SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return session.apply_sql_defaults(spark)


@pytest.fixture
def scratch(spark) -> Iterator[Scratch]:
    with Scratch(spark) as scratch:
        yield scratch


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Return a directory of small tables covering every kind of data quality issue."""
    return messy_school.write(tmp_path_factory.mktemp("messy"))


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Simulate large inputs by disabling broadcast joins and lowering the hot-key threshold to a few rows."""
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 3)
    with configured(spark, NO_BROADCAST):
        yield
