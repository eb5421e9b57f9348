"""Equal-width histogram bins over a per-group [lo, hi] range."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def equal_width_bin(x: Column, lo: Column, hi: Column, n_bins: int) -> Column:
    """1-based bin of ``x`` among ``n_bins`` equal bins over [lo, hi].

    The maximum falls in the last bin.  When ``lo == hi`` every value is in bin 1.
    """
    width = (hi - lo) / F.lit(float(n_bins))
    raw = F.floor((x - lo) / width) + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(n_bins))).cast("int")


def bin_edges(bin_col: Column, lo: Column, hi: Column, n_bins: int) -> tuple[Column, Column]:
    """Lower and upper edge of a 1-based bin."""
    width = (hi - lo) / F.lit(float(n_bins))
    return lo + (bin_col - 1) * width, lo + bin_col * width
