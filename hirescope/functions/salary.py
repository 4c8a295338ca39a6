"""Figures from free-text salaries such as "De 28 000 € à 34 000 € brut par an"."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions.text import clean_text

# Paid hours per year, assuming a 35-hour week.
HOURS_PER_YEAR = 1820
MONTHS_PER_YEAR = 12

# Matches a number with optional thousands separators, decimals and "k" suffix.
_AMOUNT = r"(\d++(?: \d{3}(?!\d))*+(?:[.,]\d++)?+)( ?k)?+"
_FIRST_TWO_AMOUNTS = rf"{_AMOUNT}(?:\D*+{_AMOUNT})?"


def extract_first_number(salary: Column | str) -> Column:
    """Extract the first digit sequence, ignoring units; null if missing or on bigint overflow."""
    return F.regexp_extract(salary, r"\d+", 0).try_cast("bigint")


def normalize_salary_text(salary: Column | str) -> Column:
    """Lowercase the salary, collapse whitespace and remove installment counts ("sur 13 mois")."""
    return F.regexp_replace(F.lower(clean_text(salary)), r"sur \d+ mois", "")


def pay_period(salary_text: Column) -> Column:
    """Infer the pay period as 'hour', 'month' or 'year'; null if the text has no amount.

    ``salary_text`` must be the output of ``normalize_salary_text``.
    """
    period = (
        F.when(salary_text.rlike("heure|horaire"), "hour")
        .when(salary_text.rlike("mois|mensuel"), "month")
        .otherwise("year")
    )
    return F.when(salary_text.rlike(r"\d"), period)


def yearly_amounts(salary_text: Column, period: Column) -> tuple[Column, Column]:
    """Extract the first two amounts and convert them to euros per year; each is null if missing.

    ``salary_text`` must be the output of ``normalize_salary_text``.
    """
    first_amount, first_unit, second_amount, second_unit = (
        F.regexp_extract(salary_text, _FIRST_TWO_AMOUNTS, group)
        for group in (1, 2, 3, 4)
    )
    multiplier = F.when(F.concat(first_unit, second_unit) != "", 1000).otherwise(1)
    periods_per_year = (
        F.when(period == "hour", HOURS_PER_YEAR)
        .when(period == "month", MONTHS_PER_YEAR)
        .otherwise(1)
    )

    def annualize(amount: Column) -> Column:
        return (
            F.translate(amount, ", ", ".").try_cast("double")
            * multiplier
            * periods_per_year
        )

    return annualize(first_amount), annualize(second_amount)
