"""Column names and time layouts that the caller names."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from flowlens.functions.timestamps import parse_event_time
from flowlens.operators.prepare import prepare_log


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_further_time_layouts(spark, zone):
    # 10 March 2024, 02:30 does not exist in New York; event times have no zone.
    texts = ["10.03.2024 02:30", "2024-03-10 02:30:00", "3/10/2024 2:30", " 20240310T0230 ", "31.02.2024 10:00", "junk", "", None]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, x string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        time = parse_event_time(F.col("x"), ["dd.MM.yyyy HH:mm", "yyyyMMdd'T'HHmm"]).cast("string")
        found = [r[0] for r in rows.orderBy("i").select(time).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == ["2024-03-10 02:30:00"] * 4 + [None] * 4
