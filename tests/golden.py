"""A small hand-checked permit log, built as upload tables.

The rows are made up for the tests.  The log has a rework loop (c2 reviews
twice), overlapping events (c2's review starts before its submission ends),
a one-event case (c4), an empty day (2 January) and two edges tied on score.
"""

from __future__ import annotations

import datetime as dt

HEADER = ["CASE ID", "EVENT", "START TIME", "END TIME", "TEAM", "SYSTEM NAME", "USER"]
LINES = [
    ("c1", "Submit", "2023-01-01 09:00:00", "2023-01-01 09:10:00", "intake", "web", "u1"),
    ("c1", "Review", "2023-01-01 09:30:00", "2023-01-01 10:00:00", "claims", "core", "u2"),
    ("c1", "Pay", "2023-01-01 10:00:00", "2023-01-01 10:05:00", "finance", "erp", "u3"),
    ("c2", "Submit", "2023-01-01 10:00:00", "2023-01-01 10:20:00", "intake", "web", "u1"),
    ("c2", "Review", "2023-01-01 10:10:00", "2023-01-01 11:10:00", "claims", "core", "u2"),
    ("c2", "Review", "2023-01-01 12:10:00", "2023-01-01 12:40:00", "claims", "core", "u4"),
    ("c2", "Pay", "2023-01-01 13:00:00", "2023-01-01 13:05:00", "finance", "erp", "u3"),
    ("c3", "Submit", "2023-01-03 08:00:00", "2023-01-03 08:10:00", "intake", "web", "u1"),
    ("c3", "Review", "2023-01-03 08:20:00", "2023-01-03 08:40:00", "claims", "core", "u2"),
    ("c3", "Pay", "2023-01-03 09:00:00", "2023-01-03 09:05:00", "finance", "erp", "u3"),
    ("c4", "Submit", "2023-01-03 11:00:00", "2023-01-03 11:10:00", "intake", "web", "u1"),
]
LOG_ID = "0123456789abcdef01234567"


def golden_tables(spark, lines=LINES, header=HEADER, log_id=LOG_ID, shuffle: bool = False):
    """``(uploads, log_rows)`` DataFrames holding one uploaded log."""
    uploads = spark.createDataFrame(
        [(log_id, "claims.csv", dt.datetime(2023, 2, 1), "analyst", header, None)],
        "log_id string, file_name string, uploaded_at timestamp_ntz, uploaded_by string, "
        "header array<string>, removed_at timestamp_ntz")
    numbered = list(enumerate(lines, start=1))
    if shuffle:
        numbered = list(reversed(numbered))
    rows = [(log_id, n, c, e, None, None, sysn, u, team, s, en, None, None)
            for n, (c, e, s, en, team, sysn, u) in numbered]
    log_rows = spark.createDataFrame(
        rows, "log_id string, line_no bigint, case_ref string, event string, activity string, task string, "
              "system_name string, user_name string, team string, start_time string, end_time string, "
              "cost string, note string")
    return uploads, log_rows


def write_tables(spark, folder: str, **kw) -> str:
    uploads, log_rows = golden_tables(spark, **kw)
    uploads.write.mode("overwrite").parquet(f"{folder}/uploads.parquet")
    log_rows.write.mode("overwrite").parquet(f"{folder}/log_rows.parquet")
    return folder
