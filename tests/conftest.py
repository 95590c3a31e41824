import pytest

from sinopse.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "sinopse-tests",
        master="local[4]",
        **{"spark.sql.shuffle.partitions": "4", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
