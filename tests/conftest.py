import os
from pathlib import Path

import pytest

from slotlake.operators.groups import MAX_GROUP_ROWS_SETTING
from slotlake.session import build_session, configure
from slotlake.sources.store import Store
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def cluster_like(spark):
    """Return a session that simulates large tables: no auto-broadcast and a low skew threshold."""
    session = configure(spark.newSession())
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.fixture
def checkpointed(spark, monkeypatch) -> list:
    """Record every DataFrame checkpointed during the test so that its plan can be inspected."""
    checkpointed_dfs = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    return checkpointed_dfs


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small, synthetic edge-case tables."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def tiny_group_limit(spark):
    """Treat every group of more than two rows as too large for one task."""
    spark.conf.set(MAX_GROUP_ROWS_SETTING, "2")
    yield
    spark.conf.unset(MAX_GROUP_ROWS_SETTING)
