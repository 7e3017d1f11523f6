"""Segments of users: their centres, and tables with few or no users."""

from __future__ import annotations

import numpy as np

from tests.conftest import table_root
from tests.test_edges import t, txn_rows
from tidyledger.operators.segments import buying_habits, user_segments
from tidyledger.plans import amounts
from tidyledger.schemas import USERS_SCHEMA


def test_users_are_nearest_to_the_mean_of_their_segment(spark):
    found = amounts.user_segments(spark, table_root("sf0.01")).toPandas()
    traits = np.column_stack([np.log(found.purchases), found.high_share, found.credit_score, found.age])
    traits = (traits - traits.mean(0)) / traits.std(0)
    centres = np.array([traits[found.segment == s].mean(0) for s in range(1, 6)])
    nearest = ((traits[:, None] - centres) ** 2).sum(2).argmin(1) + 1
    assert found.user_id.is_unique and set(found.segment) == {1, 2, 3, 4, 5}
    assert (nearest != found.segment).mean() <= 0.01


def test_purchases_count_once_and_users_need_score_and_age(spark):
    rows = [("T1", "U1", 5.0, t(1)), ("DUP_T1", "U1", 5.0, t(1)), ("T2", "U1", 9.0, None), ("T3", "U1", 9.0, None)]
    rows += [("T4", "U1", None, t(2)), ("T5", "U1", float("nan"), t(2)), ("T6", "U2", 1.0, t(1)), ("T7", None, 1.0, t(1)), ("T8", "U3", 1.0, t(1))]
    users = [("U1", None, 30), ("U1", 500, 30), ("U2", 500, None), ("U3", 700, 40), ("U4", 500, 30), (None, 1, 1)]
    habits = buying_habits(txn_rows(spark, rows), spark.createDataFrame(users, USERS_SCHEMA), 5.0)
    assert sorted(map(tuple, habits.collect())) == [("U1", 2, 0.5, 500, 30), ("U3", 1, 0.0, 700, 40)]
    assert len({r.segment for r in user_segments(habits).collect()}) == 2
    assert [r.segment for r in user_segments(habits.limit(1)).collect()] == [1]
    assert user_segments(habits.limit(0)).collect() == []
