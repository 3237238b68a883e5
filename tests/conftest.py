import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from cartwake.rules import RuleBook
from cartwake.schemas import TABLE_SCHEMAS
from cartwake.session import build_session
from cartwake.workspace import Workspace
from tests.builders import HEADER_RULES, RULES, make_table_df, write_tables
from tests.odd_tables import generate_edge_case_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("scratch")
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(scratch_dir),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={scratch_dir}/derby.log",
        # Results must not depend on the session time zone, so the tests run in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tests", "local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override a Spark config option for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def set_option(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_option
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable automatic broadcast joins so that small tables exercise the code paths for large ones."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def in_one_task(configure) -> None:
    """Reduce planning and scheduling overhead for tests that run hundreds of tiny jobs."""
    configure("spark.sql.shuffle.partitions", 1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.codegen.wholeStage", False)


@pytest.fixture(scope="session")
def shop_data() -> str:
    """Return the directory of a realistic shop dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Return a directory of small tables in which nearly every value is an edge case."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def rules(spark) -> RuleBook:
    return RuleBook.from_table(make_table_df(spark, "lookup_rules", *RULES))


@pytest.fixture
def workspace_with(spark, tmp_path) -> Callable[..., Workspace]:
    """Return a factory that builds a workspace from rows per table. Other tables are empty, except the rule tables."""

    def make_workspace(**tables: list[dict]) -> Workspace:
        defaults = dict.fromkeys(TABLE_SCHEMAS, []) | {
            "lookup_rules": RULES,
            "header_rules": HEADER_RULES,
        }
        data_dir = write_tables(tmp_path / "data", **(defaults | tables))
        return Workspace(spark, data_dir, str(tmp_path / "output"))

    return make_workspace
