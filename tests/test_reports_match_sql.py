"""Each report equals its plain-SQL statement, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql, table_root
from tidyledger.plans import amounts
from tidyledger.sources.tables import read_users


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_user_spend_profile_matches_sql(spark, table_set):
    root = table_root(table_set)
    profile = amounts.user_spend_profile(spark, root)
    assert_matches_sql(profile.drop("credit_score", "age"), root, amounts.USER_SPEND_PROFILE_SQL)
    users = read_users(spark, root)
    same = [profile[c].eqNullSafe(users[c]) for c in users.columns]
    assert profile.join(users, same, "left_anti").isEmpty()
