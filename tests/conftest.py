import math
import os
import tempfile

import duckdb
import pytest

from riskloom.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
RAW_TABLES = ["card_txn", "txn_identity", "bank_contacts", "call_reports", "filing_pages", "score_requests"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = local_session("riskloom-tests", cores="4", partitions=8)
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="riskloom-test-")


def duck(folder: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19]
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)
