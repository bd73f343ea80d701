"""SQL expressions for converting decimal years to calendar dates."""

from __future__ import annotations


def decimal_year_to_date(decimal_year: str) -> str:
    """Convert a decimal year to 1 January plus the elapsed whole days; null outside years 1-9999.

    The fraction uses decimal arithmetic because floating point would put 2013.6 a day early.
    """
    year = f"int(floor({decimal_year}))"
    fraction = f"(CAST({decimal_year} AS decimal(18, 9)) - {year})"
    days = f"int(floor({fraction} * dayofyear(make_date({year}, 12, 31))))"
    return (
        f"IF({decimal_year} >= 1 AND {decimal_year} < 10000, "
        f"date_add(make_date({year}, 1, 1), {days}), NULL)"
    )


def date_parts(date: str, prefix: str = "") -> list[str]:
    """Extract the year, month and day of a date as three aliased columns."""
    return [f"{part}({date}) AS {prefix}{part}" for part in ("year", "month", "day")]
