"""Column expressions shared by the jobs; all run inside the JVM."""

from airtrend.functions.scalar import (
    UNIT_FACTORS_TO_PPM,
    convert_units,
    normalize,
    pct_change,
    register_sql_functions,
    to_ppm,
    unit_factor,
    weekly_pct_change,
)
from airtrend.functions.dates import calendar_date, day_of

__all__ = [
    "UNIT_FACTORS_TO_PPM", "convert_units", "normalize", "pct_change",
    "register_sql_functions", "to_ppm", "unit_factor", "weekly_pct_change",
    "calendar_date", "day_of",
    
]
