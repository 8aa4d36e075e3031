"""Shared SparkSession and data directory fixtures.

A single small job leaves most cores idle, so tests that depend only on these fixtures and their own temp directory
are submitted to a thread pool at session start. Each result is reported when pytest reaches that test.
"""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from hypothesis import is_hypothesis_test

from quayside.scaling.sizing import HOT_KEY_ROWS, SMALL_TABLE_BYTES
from quayside.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables

_SESSION_FIXTURES = {"spark", "crowded", "large", "either_session"}
_SHAREABLE_FIXTURES = _SESSION_FIXTURES | {"awkward_dir", "empty_dir", "tmp_path"}
_FUTURE_KEY = pytest.StashKey[Future]()


def _can_run_concurrently(item):
    argnames = [mark.args[0] for mark in item.iter_markers("parametrize")]
    param_names = {
        name
        for names in argnames
        for name in ([names] if isinstance(names, str) else names)
    }
    fixtures = set(inspect.signature(item.function).parameters) - param_names
    return (
        bool(fixtures & _SESSION_FIXTURES)
        and fixtures <= _SHAREABLE_FIXTURES
        and not is_hypothesis_test(item.function)
    )


def _needs_idle_process(item):
    """Return True for non-Spark property tests, which may have a deadline that only an idle process can meet."""
    return is_hypothesis_test(item.function) and "spark" not in item.fixturenames


def pytest_collection_modifyitems(items):
    items.sort(
        key=lambda item: (_needs_idle_process(item), _can_run_concurrently(item))
    )


@pytest.fixture(scope="session", autouse=True)
def early_starts(request, tmp_path_factory):
    def resolve_argument(item, name):
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        if name == "either_session":
            return request.getfixturevalue(item.callspec.params[name])
        return (
            request.getfixturevalue(name)
            if name in _SHAREABLE_FIXTURES
            else item.callspec.params[name]
        )

    pool = ThreadPoolExecutor(max_workers=5)
    for item in filter(_can_run_concurrently, request.session.items):
        kwargs = {
            name: resolve_argument(item, name)
            for name in inspect.signature(item.function).parameters
        }
        item.stash[_FUTURE_KEY] = pool.submit(item.function, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    if _FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session with a large UTC offset, since results must not depend on the session time zone."""
    session = build_session(
        "quayside-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def crowded(spark):
    """A session that forces large-table plans: broadcast joins are disabled and the hot key threshold is three rows."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES, "0")
    session.conf.set(HOT_KEY_ROWS, "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def large(spark):
    """A session that treats the sample dimension tables as small and the fact tables as large."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES, "35000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture(params=["spark", "crowded"])
def either_session(request):
    """Run a test once with small-table plans and once with large-table plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A data directory of edge cases: nulls, duplicates, ties and unusual strings."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A data directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
