"""Calendar parts of a date and parsing of the date spellings found in exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Month-first dates, zero-padded or not (1/5/2021, 01/05/2021), and ISO dates.
MONTH_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def with_date_parts(df: DataFrame, date_column: str) -> DataFrame:
    """Append year, month and day (int) of ``date_column``; NULL for a NULL date."""
    d = F.col(date_column)
    return df.withColumns({"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)})


def parse_date(text: Column) -> Column:
    """Date of a month-first or ISO date string; NULL when it is neither or not a real day."""
    return (
        F.when(text.rlike(MONTH_FIRST_PATTERN), F.try_to_timestamp(text, F.lit("M/d/yyyy")).cast("date"))
        .when(text.rlike(ISO_PATTERN), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))
    )
