"""Faulty lines are set aside unchanged, and the status of cases survives a restart of its stream."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from flowlens.plans import monitoring
from flowlens.sources.tables import read_log_rows, read_uploads
from flowlens.streaming import current_status, stream_case_status


def test_quarantine_holds_the_faulty_lines(spark, odd):
    table = os.path.join(tempfile.mkdtemp(prefix="run-faults-", dir="/tmp"), "quarantine")
    report = monitoring.log_quality_report(spark, odd, table).agg(F.sum("n_faulty"), F.sum("n_repeated")).first()
    aside = spark.read.parquet(table)
    assert report[0] == aside.count() > report[1] > 0
    assert aside.drop("faults").exceptAll(read_log_rows(spark, odd)).count() == 0


def test_case_status_goes_on_after_a_stop(spark, odd):
    base = tempfile.mkdtemp(prefix="run-status-", dir="/tmp")
    lines, status = os.path.join(base, "lines"), os.path.join(base, "status")
    rows = read_log_rows(spark, odd)
    for part in range(2):  # later lines arrive first
        rows.where(F.pmod("line_no", F.lit(2)) == 1 - part).write.mode("append").parquet(lines)
        stream_case_status(spark, read_uploads(spark, odd), lines, status, available_now=True).awaitTermination()
    found = current_status(spark, status)
    whole = monitoring.live_case_status(spark, odd)
    assert found.count() == whole.count() > 0
    assert found.exceptAll(whole).count() == 0
