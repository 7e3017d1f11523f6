"""The intended cleaning job keeps exactly one row per business key, with the id and
derived values that plain SQL picks."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql, table_root
from tidyledger.plans import cleaning


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_clean_transactions_intended_keys(spark, table_set):
    root = table_root(table_set)
    clean = cleaning.clean_transactions_intended(spark, root)
    keys = clean.select("user_id", "amount", "ts", "transaction_id", "category", "amount_normalized")
    assert_matches_sql(keys, root, cleaning.CLEAN_TRANSACTIONS_INTENDED_KEYS_SQL)
    assert clean.groupBy("user_id", "amount", "ts").count().where("count > 1").count() == 0
