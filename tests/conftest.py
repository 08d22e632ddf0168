import os

import duckdb
import pytest

from starloom.session import local_session

# Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders.
DATA_DIR = os.environ["TEST_DATA_DIR"]


def data(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="starloom-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_over(folder: str):
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from read_parquet('{os.path.join(folder, f)}')")
    return con


@pytest.fixture(scope="session")
def duck_small():
    return duck_over(data("sf0.001"))


@pytest.fixture(scope="session")
def duck_odd():
    return duck_over(data("odd"))
