"""Column-level functions: landing normalisation, line totals and ordering helpers."""

from wareflow.functions.scalars import (
    hex_text,
    landing_text,
    line_total,
    normalize_dates,
    normalize_newlines,
    smallest_first,
)

__all__ = ["hex_text", "landing_text", "line_total", "normalize_dates", "normalize_newlines",
           "smallest_first"]
