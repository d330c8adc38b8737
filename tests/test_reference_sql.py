"""Every job that has reference SQL returns exactly the rows the SQL states, on clean and dirty tables."""

import os

import pytest

from marketlens.plans import affinity, campaigns, customers, interchange, measurement, reporting
from marketlens.plans.reference_sql import REFERENCE_SQL
from tests.compare import duck, duck_rows, first_difference, spark_rows

MODULES = (customers, measurement, reporting, affinity, campaigns, interchange)


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    df = job(name)(spark, base)
    cols, expected = duck_rows(duck(base), REFERENCE_SQL[name])
    assert sorted(df.columns) == sorted(cols)
    got = spark_rows(df.select(*cols))
    assert len(got) == len(expected)
    assert got == expected, first_difference(got, expected)
