"""Shared test fixtures, including the Spark session and sample tables."""

from __future__ import annotations

import itertools
import os
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path

import pytest

from caseloom.session import build_session
from caseloom.sources.files import Folder
from caseloom.sources.scratch import cleanup_scratch_folders
from caseloom.sources.store import Store
from caseloom.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Tests run many tiny queries, so the optimising JIT compiler would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A large UTC offset and daylight saving time expose any dependence on the time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("caseloom-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    cleanup_scratch_folders()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session", params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def config(spark, sample_dir):
    return Warehouse(spark, sample_dir).config


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a context manager that injects and expects a failure between write and commit."""

    @contextmanager
    def inject_commit_failure(after_commits: int = 0):
        original_write = Folder.write
        commit_counters = defaultdict(itertools.count)

        def fail_on_marker(folder: Folder, name: str, content: bytes) -> None:
            if content and next(commit_counters[folder._root]) >= after_commits:
                raise InterruptedError("stopped by the test")
            original_write(folder, name, content)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            failing_folder_cls = type(
                "StoppingFolder", (Folder,), {"write": fail_on_marker}
            )
            patch.setattr("caseloom.sources.store.Folder", failing_folder_cls)
            yield

    return inject_commit_failure
