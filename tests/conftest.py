import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.odd_tables import make_edge_case_tables
from tests.support import get_data_dir, write_tables
from tunerank.session import build_session

_OUTCOME = pytest.StashKey[Future]()
_SHARED_FIXTURES = {
    "spark",
    "small_dir",
    "medium_dir",
    "odd_dir",
    "empty_dir",
    "tmp_path",
}


@pytest.fixture(scope="module", autouse=True)
def overlapping_tests(request, tmp_path_factory):
    """Run a module's tests marked ``overlap`` concurrently, since small Spark jobs spend most of their time waiting.

    These tests may use parametrization, ``tmp_path`` and module- or session-scoped fixtures. Marked tests from later
    modules run in the same batch if they only need shared fixtures.
    """

    def get_params(item: pytest.Function) -> dict:
        return item.callspec.params if hasattr(item, "callspec") else {}

    def can_run_now(item: pytest.Function) -> bool:
        required_fixtures = (
            inspect.signature(item.function).parameters.keys() - get_params(item).keys()
        )
        return item.module is request.module or required_fixtures <= _SHARED_FIXTURES

    def resolve_argument(item: pytest.Function, name: str):
        if name in get_params(item):
            return get_params(item)[name]
        return (
            tmp_path_factory.mktemp("test")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    args_by_test = {
        item: [
            resolve_argument(item, name)
            for name in inspect.signature(item.function).parameters
        ]
        for item in request.session.items
        if item.get_closest_marker("overlap")
        and _OUTCOME not in item.stash
        and can_run_now(item)
    }
    with ThreadPoolExecutor(8) as pool:
        for item, args in args_by_test.items():
            item.stash[_OUTCOME] = pool.submit(item.function, *args)


def pytest_pyfunc_call(pyfuncitem):
    """Report the outcome of a test that has already run, instead of calling it again."""
    if _OUTCOME not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        # Disable the C2 JIT compiler: its overhead outweighs the benefit for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        saved_model=make_edge_case_tables()["saved_model"],
    )
