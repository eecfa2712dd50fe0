"""Fixed-point money arithmetic with four decimal places, rounded half up."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DecimalType

MONEY = DecimalType(19, 4)
TOTAL = DecimalType(38, 4)
MULTIPLIER = DecimalType(10, 4)

TICK = Decimal("0.0001")
TICKS_PER_UNIT = 10_000
MAX_MONEY = 10 ** (MONEY.precision - MONEY.scale) - TICK


def to_money(amount: Column | Decimal | int | None) -> Column:
    """Cast a literal or column expression to ``MONEY``."""
    return lit(amount).cast(MONEY)


def try_to_money(amount: Column) -> Column:
    """Cast ``amount`` to ``MONEY``, returning null on overflow since no bid could be that large."""
    return amount.try_cast(MONEY)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast to ``TOTAL``."""
    return coalesce(amount, lit(0)).cast(TOTAL)


def total(amount_col: str, condition: Column | None = None) -> Column:
    """Sum ``amount_col`` over the rows matching ``condition``, returning 0 if there are none."""
    return coalesce_zero(
        F.sum(amount_col if condition is None else when(condition, col(amount_col)))
    )
