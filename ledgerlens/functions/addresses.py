"""Address normalisation and the label fallback rule used by every labelled result."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.constants import MISSING_ADDRESS_LABEL

# Leading or trailing Unicode white space (``trim`` alone removes only spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def address_key(col: Column) -> Column:
    """The lookup key of an address: lower-cased with surrounding white space removed."""
    return F.lower(F.regexp_replace(col, _EDGE_SPACE, ""))


def topic_address(topic: Column) -> Column:
    """The address held in a 32-byte indexed topic: 0x and its last 40 hex digits, lower-cased."""
    return F.concat(F.lit("0x"), F.lower(F.substring(topic, -40, 40)))


def label_or_fallback(address: Column, registry_label: Column) -> Column:
    """Label rule: NULL or empty gives the sentinel; a registry hit gives its label as
    stored; a miss gives the address unchanged, case and padding kept."""
    return (
        F.when(address.isNull() | (address == ""), F.lit(MISSING_ADDRESS_LABEL))
        .otherwise(F.coalesce(registry_label, address))
    )
