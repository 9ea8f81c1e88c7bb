"""Money arithmetic.

Sums of doubles depend on the order in which partitions are combined.  Money
is therefore summed as ``decimal(38, 18)`` and returned as a double: the
result is the same whatever the partitioning, and aggregates can be
pre-combined before joins without changing a single bit of the output.
Amounts beyond ``EXACT_BELOW`` do not fit such sums; a partial total adds them
apart, as doubles, so that no price text is too large.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,18)"
EXACT_BELOW = 1e12


def money_total(c: Column) -> Column:
    """Partial total of a double money column: struct of ``exact`` and ``large``."""
    fits = F.abs(c) < EXACT_BELOW
    return F.struct(F.sum(F.when(fits, c).try_cast(MONEY)).alias("exact"), F.sum(F.when(~fits, c)).alias("large"))


def money_merged(partial: Column) -> Column:
    """Partial total of partial totals."""
    return F.struct(F.sum(partial["exact"]).alias("exact"), F.sum(partial["large"]).alias("large"))


def money_value(partial: Column) -> Column:
    """A partial total as a double; NULL if it has no amounts."""
    exact, large = partial["exact"].cast("double"), partial["large"]
    return F.coalesce(exact + large, exact, large)


def money_sum(c: Column) -> Column:
    """Order-independent sum of a double money column, as a double."""
    return money_value(money_total(c))


def money_mean(c: Column) -> Column:
    """Order-independent mean of a double column, as a double (NULLs ignored)."""
    fits = F.abs(c) < EXACT_BELOW
    exact = F.avg(F.when(fits, c).try_cast(MONEY)).cast("double")
    return F.when(F.count_if(~fits) > 0, money_sum(c) / F.count(c)).otherwise(exact)


def line_total(amount: Column, price_usd: Column) -> Column:
    """USD value of a sales line: quantity times USD unit price."""
    return amount.cast("double") * price_usd
