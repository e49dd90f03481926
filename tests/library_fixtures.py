"""Fixtures that every test of the library shares."""

import tempfile

import pytest
from pyspark.sql import SparkSession
from table_checks import data_root

from sparkpulse.session import SESSION_DEFAULTS


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "8")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session = builder.getOrCreate()
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")
