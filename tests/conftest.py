import itertools
import os

import pytest

from starfold.operators.similarity import search
from starfold.session import build_session
from starfold.sources import files
from tests.hostile import generate_edge_case_rows
from tests.support import CLUSTER_LIKE_CONF, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("starfold-tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def hostile_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("hostile"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that injects one failure just before or after the n-th commit from now."""

    def inject_failure(n: int = 1, after: bool = False):
        original_create_text = files.create_text
        commit_counter = itertools.count(1)

        def failing_create_text(*args):
            should_fail = next(commit_counter) == n
            if after or not should_fail:
                original_create_text(*args)
            if should_fail:
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(files, "create_text", failing_create_text)

    return inject_failure


@pytest.fixture
def as_on_a_cluster(spark):
    original_conf = {name: spark.conf.get(name) for name in CLUSTER_LIKE_CONF}
    for name, value in CLUSTER_LIKE_CONF.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def work(monkeypatch):
    """Record the size (blocks * batches) of each section that a similarity search processes."""
    sizes = []

    def spy(queries, raters, sections, *args):
        sizes.extend(section.blocks * section.batches for section in sections)
        return original_meet(queries, raters, sections, *args)

    original_meet = search.meet
    monkeypatch.setattr(search, "meet", spy)
    return sizes
