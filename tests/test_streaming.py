"""Streaming jobs over files the tests write themselves: micro-batch by micro-batch
results, the lateness rule, and exactly-once output across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import time

from tidyledger.schemas import AUDIT_SCHEMA
from tidyledger.streaming import alarm

DAY = dt.datetime(2026, 3, 5)


def at(hour: int, minute: int = 0) -> dt.datetime:
    return DAY + dt.timedelta(hours=hour, minutes=minute)


def drop_file(spark, rows, schema, folder: str, seq: int) -> None:
    """Write one arriving file into ``folder``; ``seq`` orders the files by time."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    newest = max((os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")), key=os.path.getctime)
    stamp = time.time() - 10_000 + seq * 10
    os.utime(newest, (stamp, stamp))


def removal(ts: dt.datetime, n: int, group: str = "DUPLICATE_REMOVAL"):
    return (group, "Dupe_test", ts, '{"removedDupes": %d}' % n, ts)


def test_alarm_stream_updates_late_rule_and_restart(spark, scratch):
    source, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(source)

    def run():
        alarm.start_removal_alarm(spark, source, out, ckpt, max_files_per_trigger=1).awaitTermination()

    # First micro-batch: the newest event time becomes 13:00.
    drop_file(spark, [removal(at(10, 30), 100), removal(at(11, 10), 300), removal(at(13), 50)], AUDIT_SCHEMA, source, 1)
    run()
    first = {r["window_start"]: (r["removed"], r["state"]) for r in alarm.latest_alarm_rows(spark, out).collect()}
    assert first == {at(10): (100, "OK"), at(11): (300, "OK"), at(13): (50, "OK")}

    # Second micro-batch: 10:00-11:00 ended two hours before 13:00 and may be ignored;
    # 11:00-12:00 ended exactly one hour before and must still be counted.
    drop_file(spark, [removal(at(10, 40), 7), removal(at(11, 50), 301), removal(at(12, 5), 1, "OTHER")], AUDIT_SCHEMA, source, 2)
    run()
    # Restart from the checkpoint with one more file.
    drop_file(spark, [removal(at(13, 30), 600), removal(at(14), 5)], AUDIT_SCHEMA, source, 3)
    run()
    final = {r["window_start"]: (r["removed"], r["state"]) for r in alarm.latest_alarm_rows(spark, out).collect()}
    assert final[at(11)] == (601, "ALARM")
    assert final[at(13)] == (650, "ALARM")
    assert final[at(14)] == (5, "OK")
    assert final[at(10)][0] in (100, 107)
    assert at(12) not in final


def test_alarm_output_is_readable_before_any_event(spark, scratch):
    source = f"{scratch}/src"
    os.makedirs(source)
    alarm.start_removal_alarm(spark, source, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    assert alarm.latest_alarm_rows(spark, f"{scratch}/out").count() == 0


# Made up for the test: files of both feeds with a repeated line, a marked copy, a tie and rejected lines.
LANDED_FILES = {
    "t1": ["TransactionID,UserID,TransactionAmount,Timestamp,Merchant,Channel", "T1,U1,5,2026-03-01 00:00:00,a,web", "T1,U1,5,2026-03-01 00:00:00,a,web"],
    "t2": ["DUP_T1,U1,5,2026-03-01 00:00:00,a,web", "T2,U2,,,b,pos", "T3,,1,2026-03-01 00:00:00,b,pos", "too,few"],
    "t3": ["T0,U1,5,2026-03-01 00:00:00,a,web", "X2,U2,,,b,pos", "T9,U9,1,2026-03-01 00:00:00,b,pos"],
    "u1": ["UserID;CreditScore;Age", "U1;700;30", "U2;x;1"],
    "u2": ["U2;600;40", "U2;610;40"],
}
