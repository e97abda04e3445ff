"""Shared fixtures for Spark sessions and test data directories."""

import os

import pytest

from shelfline.session import create_local_session
from tests import sample_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("workspace")),
        # On tiny tables the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.master": "local[*,2]",
    }
    session = create_local_session(memory="6g", overrides=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def uncoalesced(spark):
    """Return a session without AQE coalescing, so tiny tables span partitions like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    return session


@pytest.fixture
def written_plans(spark, monkeypatch, capsys):
    """Capture the physical plan of every DataFrame written during the test, in order."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def capture_plan_and_get_writer(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_plan_and_get_writer))
    return plans


@pytest.fixture
def set_parallelism(spark):
    """Yield a function that overrides default parallelism to simulate another cluster size."""
    conf = spark.sparkContext._jsc.sc().conf()
    original_parallelism = spark.sparkContext.defaultParallelism

    def set_cores(num_cores):
        conf.set("spark.default.parallelism", str(num_cores))
        assert spark.sparkContext.defaultParallelism == num_cores

    yield set_cores
    set_cores(original_parallelism)


@pytest.fixture(scope="session")
def shop_dir():
    """Return the directory of the synthetic retail dataset at its smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a data directory of edge-case series and postings."""
    return sample_data.write_tables(
        tmp_path_factory.mktemp("awkward"), **sample_data.awkward()
    )


@pytest.fixture(scope="session")
def weekly_dir(tmp_path_factory):
    """Return a data directory of weekly seasonal series of varied volume, plus degenerate cases."""
    return sample_data.write_tables(
        tmp_path_factory.mktemp("weekly"), **sample_data.weekly()
    )


@pytest.fixture
def make_dir(tmp_path_factory):
    """Return a factory that writes the given tables and a calendar to a new data directory."""

    def create_data_dir(**tables):
        tables.setdefault("retail_calendar", sample_data.calendar())
        return sample_data.write_tables(tmp_path_factory.mktemp("data"), **tables)

    return create_data_dir


@pytest.fixture
def panel_of(spark):
    """Return a factory that combines lists of panel rows into one DataFrame."""

    def build_panel(*series):
        rows = [row for series_rows in series for row in series_rows]
        return spark.createDataFrame(sample_data.to_arrow("sales_panel", rows))

    return build_panel
