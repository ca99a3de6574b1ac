"""Column expressions shared by the jobs: lenient parsing of outside text,
calendar arithmetic and literal text matching. All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from marquee.functions.dates import strict_date
from marquee.functions.numbers import decimal_text, id_text, whole_number_text

__all__ = ["strict_date", "decimal_text", "id_text", "whole_number_text"]
