"""Date and season expressions that are independent of the session time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

SEASON_START_MONTH = 8
SECONDS_PER_DAY = 86_400
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(string_col: str) -> Column:
    """Parse a string column strictly as yyyy-MM-dd, returning null for other formats or invalid dates."""
    return when(
        col(string_col).rlike(ISO_DATE_PATTERN), col(string_col).try_cast("date")
    )


def date_to_season(date_col: str) -> Column:
    """Return the August-to-July season of a date column, e.g. '2021/2022', or null if the date is null."""
    return _format_season(
        f"year({date_col}) - int(month({date_col}) < {SEASON_START_MONTH})"
    )


def previous_season(season_col: str) -> Column:
    """Return the label of the season preceding the one in `season_col`."""
    return _format_season(f"int(split_part({season_col}, '/', 1)) - 1")


def _format_season(start_year_expr: str) -> Column:
    return expr(
        f"concat(string({start_year_expr}), '/', string({start_year_expr} + 1))"
    )


def to_utc_date(timestamp_col: str) -> Column:
    """Convert a timestamp column to its UTC date."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / {SECONDS_PER_DAY})))"
    )
