"""Parsers for locale-specific formats that must be declared explicitly. Each returns null for invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions import spelling


def decimal_comma(text: Column, precision: int = 10, scale: int = 2) -> Column:
    """Parse a decimal-comma number such as ``-12,5`` if it fits the decimal type without loss of precision."""
    pattern = rf"-?[0-9]{{1,{precision - scale}}}(?:,[0-9]{{1,{scale}}})?"
    number = F.replace(text, F.lit(","), F.lit(".")).try_cast(
        f"decimal({precision},{scale})"
    )
    return F.when(spelling.matches_fully(text, pattern), number)


def day_first_date(text: Column) -> Column:
    """Parse a valid calendar date in ``dd/MM/yyyy`` format."""
    pattern = "([0-9]{2})/([0-9]{2})/([0-9]{4})"
    iso_date = F.regexp_replace(text, pattern, "$3-$2-$1")
    return F.when(
        spelling.matches_fully(text, pattern), spelling.cast_if_fits(iso_date, "date")
    )


def yes_no(text: Column) -> Column:
    """Parse exactly ``Y`` as true and ``N`` as false."""
    return F.when(text.isin("Y", "N"), text == "Y")
