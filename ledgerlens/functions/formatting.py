"""Display texts of the dashboard and console: dollars, Gwei, counts, explorer links.

``format_number`` is applied to a double where that holds cents exactly: on doubles it agrees with Python's ``,.2f``,
whereas on decimals it rounds half-cents differently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.constants import EM_DASH, EXPLORER_TX_URL


def usd_text(x: Column) -> Column:
    """'$1,234.50'; NULL stays NULL."""
    # A double holds cents exactly only up to about 10^13.
    exact = F.format_number(F.round(x.cast("decimal(38,6)"), 2), 2)
    return F.concat(F.lit("$"), F.when(F.abs(x) < 10 ** 12, F.format_number(x.cast("double"), 2)).otherwise(exact))


def gwei_text(x: Column) -> Column:
    """'1,234.50 Gwei'; NULL stays NULL."""
    return F.concat(F.format_number(x.cast("double"), 2), F.lit(" Gwei"))


def count_text(n: Column) -> Column:
    """'1,234'."""
    return F.format_number(n, 0)


def usd_or_dash(x: Column) -> Column:
    """Dollar text when positive; an em dash when NULL, zero or negative."""
    return F.when(x > 0, usd_text(x)).otherwise(F.lit(EM_DASH))


def explorer_url(tx_hash: Column) -> Column:
    """Block-explorer page of a transaction."""
    return F.concat(F.lit(EXPLORER_TX_URL), tx_hash)
