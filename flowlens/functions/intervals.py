"""Duration text used by what-if rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HMS_PATTERN = r"^(\d+):(\d{1,2}):(\d{1,2})$"


def hms_to_minutes(col: Column) -> Column:
    """``h:mm:ss`` (hours may exceed 23) to minutes as a double; other text gives null."""
    text = F.trim(col)
    h = F.regexp_extract(text, HMS_PATTERN, 1).try_cast("bigint")
    m = F.regexp_extract(text, HMS_PATTERN, 2).try_cast("bigint")
    s = F.regexp_extract(text, HMS_PATTERN, 3).try_cast("bigint")
    minutes = h.cast("double") * 60.0 + m.cast("double") + s.cast("double") / 60.0
    return F.when(text.rlike(HMS_PATTERN), minutes)
