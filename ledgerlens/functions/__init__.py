"""Column expressions shared by the operators. All run inside the JVM except checksums."""

from ledgerlens.functions.hexcodec import (
    hex_to_long,
    hex_to_uint,
    scale_down,
    hex_quantity_defect,
)
from ledgerlens.functions.addresses import address_key, topic_address, label_or_fallback
from ledgerlens.functions.formatting import usd_text, gwei_text, count_text, usd_or_dash, explorer_url

__all__ = [
    "hex_to_long",
    "hex_to_uint",
    "scale_down",
    "hex_quantity_defect",
    "address_key",
    "topic_address",
    "label_or_fallback",
    "usd_text",
    "gwei_text",
    "count_text",
    "usd_or_dash",
    "explorer_url",
]
