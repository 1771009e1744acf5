"""IPv4 addresses as text and as integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One decimal octet 0-255 without leading zeros.
OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4 = f"^{OCTET}\\.{OCTET}\\.{OCTET}\\.{OCTET}\\z"


def is_ipv4(text: Column) -> Column:
    return F.coalesce(text.rlike(IPV4), F.lit(False))


def ipv4_to_long(text: Column) -> Column:
    """``a*16777216 + b*65536 + c*256 + d`` for a valid dotted quad, else null."""
    octets = F.split(text, "\\.")
    value = F.aggregate(octets, F.lit(0).cast("long"), lambda acc, o: acc * 256 + o.cast("long"))
    return F.when(is_ipv4(text), value)
