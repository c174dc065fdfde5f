"""Makes frames of small rows for the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def frame(spark):
    def make(rows: list[tuple], schema: str):
        return spark.createDataFrame(rows, schema).repartition(3)

    return make
