import os
from pathlib import Path

import pytest


@pytest.fixture(autouse=True)
def three_partitions(configure):
    configure("spark.sql.shuffle.partitions", "3")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])
