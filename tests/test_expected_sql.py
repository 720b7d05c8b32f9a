"""Every query with stated SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from depotline import catalog
from depotline.plans.expected_sql import EXPECTED_SQL
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir

# Columns stamped with the run clock of a stored table are compared too: the run clock is fixed.
SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_query_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(catalog, name)(spark, folder)
    cols = df.columns
    expected = rows_of_duck(duck(folder), EXPECTED_SQL[name], cols)
    assert_same(rows_of_spark(df, cols), expected, f"{name}@{scale}")
