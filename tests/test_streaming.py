"""Uploaded CSV files are picked up by the stream and stored once."""

from __future__ import annotations

import os
import tempfile

from flowlens.session import checkpoint_dir
from flowlens.sources.store import LogStore
from flowlens.streaming import stream_uploads

# Made-up upload files: a header row, then lines; one field holds a comma and a line break.
FILE_A = 'CASE ID,EVENT,START TIME,END TIME\nc1,Submit,2023-01-01 09:00:00,2023-01-01 09:10:00\n' \
         'c1,"Review, senior\nsecond line",2023-01-01 10:00:00,2023-01-01 10:30:00\n'
FILE_B = 'CASE_ID,ACTIVITY,START TIME\nk9,Intake,1/2/2023 8:05\n'


def test_stream_stores_each_file_once(spark):
    checkpoint_dir(spark)
    base = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    uploads = os.path.join(base, "uploads")
    os.makedirs(uploads)
    with open(os.path.join(uploads, "aaaaaaaaaaaaaaaaaaaaaaaa.csv"), "w", encoding="utf-8") as f:
        f.write(FILE_A)
    with open(os.path.join(uploads, "bbbbbbbbbbbbbbbbbbbbbbbb.csv"), "w", encoding="utf-8") as f:
        f.write(FILE_B)
    root = os.path.join(base, "store")
    for _ in range(2):
        q = stream_uploads(spark, uploads, root, os.path.join(base, "stream-checkpoint"), available_now=True)
        q.awaitTermination(120)
    store = LogStore(spark, root)
    ev = {(r.log_id, r.event_seq): r for r in store.events().collect()}
    assert len(ev) == 3
    a2 = ev[("aaaaaaaaaaaaaaaaaaaaaaaa", 2)]
    assert a2.event == "Review, senior\nsecond line" and a2.duration_min == 30.0
    b1 = ev[("bbbbbbbbbbbbbbbbbbbbbbbb", 1)]
    assert (b1.event, b1.activity, str(b1.start_ts)) == ("Intake", "Intake", "2023-01-02 08:05:00")
    assert store.manifest().count() == 2
