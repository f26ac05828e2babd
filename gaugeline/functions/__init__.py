"""Column expressions shared by every layout: JSON fields, numbers and time."""

from gaugeline.functions.fields import finite_number, num, num_text, txt, with_fields
from gaugeline.functions.timefmt import iso_micros, lookback_cutoff, month_of_year, parse_timestamp

__all__ = ["finite_number", "num", "num_text", "txt", "with_fields", "iso_micros", "lookback_cutoff",
           "month_of_year", "parse_timestamp"]
