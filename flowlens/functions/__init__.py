"""Column expressions shared by the operators (all JVM-side built-ins)."""

from flowlens.functions.text import strip_blank, strip_blank_or_null
from flowlens.functions.timestamps import micros_between, parse_event_time
from flowlens.functions.intervals import hms_to_minutes
from flowlens.functions.binning import equal_width_bin

__all__ = [
    "strip_blank",
    "strip_blank_or_null",
    "micros_between",
    "parse_event_time",
    "hms_to_minutes",
    "equal_width_bin",
]
