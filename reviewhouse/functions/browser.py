"""The browser rule of the review logs: an exact, case-sensitive mapping with a fallback."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Source value -> browser; anything else, NULL included, maps to DEFAULT_BROWSER.
BROWSER_BY_SYSTEM = (
    (("Google Android", "Microsoft Windows"), "Google Chrome"),
    (("Linux",), "Mozilla Firefox"),
    (("Apple MacOS", "Apple iOS"), "Safari"),
)
DEFAULT_BROWSER = "Opera"


def browser_expr(source: Column, mapping=BROWSER_BY_SYSTEM, default: str = DEFAULT_BROWSER) -> Column:
    expr = None
    for values, browser in mapping:
        cond = source.isin(*values)
        expr = F.when(cond, F.lit(browser)) if expr is None else expr.when(cond, F.lit(browser))
    return expr.otherwise(F.lit(default))


def derive_browser(df: DataFrame, source_col: str = "device", out: str = "browser",
                   mapping=BROWSER_BY_SYSTEM, default: str = DEFAULT_BROWSER) -> DataFrame:
    """Add the browser derived from ``source_col`` (the device by default; ``os`` is the likely intent)."""
    return df.withColumn(out, browser_expr(F.col(source_col), mapping, default))
