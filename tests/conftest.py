from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests import random_shop
from tests.shop import write_folder
from tests.support import start_spark


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return start_spark()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a directory of input tables with nulls, ties, skewed keys and malformed values."""
    tables = random_shop.fuzz_tables(
        random_shop.inject_defects(random_shop.generate_clean_tables())
    )
    return write_folder(tmp_path_factory.mktemp("odd"), tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a directory of empty input tables."""
    return write_folder(tmp_path_factory.mktemp("empty"), {})
