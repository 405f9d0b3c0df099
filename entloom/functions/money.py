"""Expressions for parsing monetary amounts in payment messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

from entloom.functions.patterns import NUMBER_PATTERN


def amount(text: Column) -> Column:
    """Parse ``$1,200.50``, ``€7`` or ``31 dollars`` as a decimal; null for other text or values >= 10^16."""
    is_valid = text.rlike(rf"\A(?:[$€]{NUMBER_PATTERN}|{NUMBER_PATTERN} dollars)\z")
    return when(is_valid, regexp_replace(text, "[^0-9.]", "").try_cast("decimal(18,2)"))


def currency(text: Column) -> Column:
    """Return the ISO currency code of an amount, or null if the amount cannot be parsed."""
    return when(
        amount(text).isNotNull(), when(text.startswith("€"), "EUR").otherwise("USD")
    )
