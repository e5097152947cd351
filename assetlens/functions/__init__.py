"""Column expressions shared by the operators. All are built-in Spark
expressions, so they run inside whole-stage code generation."""

from assetlens.functions.dates import invalid_date_text, iso_date
from assetlens.functions.draws import draw_bits, uniform
from assetlens.functions.nulls import differs_or_null, nan_to_null

__all__ = ["iso_date", "invalid_date_text", "uniform", "draw_bits", "nan_to_null", "differs_or_null"]
