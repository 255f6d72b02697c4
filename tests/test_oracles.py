"""Every query with a SQL statement of its result matches DuckDB on the same feed files.

The odd tables carry nulls, repeated rows and repeated keys.  Statements over stored datasets read those
that Spark built, whose own rows are checked by hand in ``test_season_by_hand``.
"""

import pytest

from diamondmart import jobs
from diamondmart.oracles import DATASET_SQL, ORACLE_SQL
from diamondmart.session import new_work_dir
from tests.conftest import data_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql_on_odd_tables(spark, name):
    src = data_dir("odd")
    assert_same(getattr(jobs, name)(spark, src), src, ORACLE_SQL[name])


@pytest.fixture(scope="module")
def datasets(spark):
    stored = {}
    for name, build in (("fct", jobs._fct_games), ("standings", jobs._standings), ("team_stats", jobs._team_stats)):
        stored[name] = new_work_dir(spark, f"test-{name}")
        build(spark, data_dir("odd")).write.parquet(stored[name])
    return stored


@pytest.mark.parametrize("name", sorted(DATASET_SQL))
def test_matches_sql_over_stored_datasets(spark, datasets, name):
    src = data_dir("odd")
    assert_same(getattr(jobs, name)(spark, src), src, DATASET_SQL[name], datasets)
