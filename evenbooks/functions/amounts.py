"""Parse amounts from strings and aggregate them without overflow."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenbooks.schema import MONEY_TYPE

AMOUNT_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"


def parse_amount(text: Column) -> Column:
    """Parse a signed 64-bit integer, returning null for any other text."""
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("bigint"))


def is_malformed(text: Column) -> Column:
    """Return true if an amount is non-null but cannot be parsed. A null amount is not malformed."""
    return text.isNotNull() & parse_amount(text).isNull()


def to_money(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TYPE`` so that sums and products stay exact."""
    return (F.col(amount) if isinstance(amount, str) else amount).cast(MONEY_TYPE)


def coalesce_zero(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TYPE``, replacing null with zero."""
    return F.coalesce(to_money(amount), to_money(F.lit(0)))


def sum_amounts(amount: Column | str = "amount", where: Column | None = None) -> Column:
    """Return an aggregate for the exact sum of the amounts that satisfy ``where``, or zero if there are none."""
    widened = to_money(amount)
    return coalesce_zero(F.sum(widened if where is None else F.when(where, widened)))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, even for values beyond the precision of a double."""
    return F.call_function("div", dividend, divisor)
