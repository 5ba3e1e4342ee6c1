"""Networks that the traffic comes from, each without the dominant ones inside it."""

from __future__ import annotations

from decimal import Decimal
from ipaddress import ip_address

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loglens.operators.reports import count_one_dimension
from loglens.sinks.tables import stored

SHARE = Decimal("0.01")
#: Prefix lengths from single addresses to large blocks, by address family.
LENGTHS = {"4": (32, 24, 16, 8), "6": (128, 64, 48, 32)}


def address_digits(text: str | None) -> str | None:
    """The family and hexadecimal digits of an address; null for other texts and zoned addresses."""
    try:
        address = ip_address(text or "")
    except ValueError:
        return None
    return None if "%" in text else f"{address.version}{address.packed.hex()}"


def network_name(digits: str, length: int) -> str:
    """A network from the digits of its prefix, such as ``192.0.2.0/24`` or ``2001:db8::/32``."""
    if digits[0] == "4":
        return ".".join(str(b) for b in bytes.fromhex(digits[1:].ljust(8, "0"))) + f"/{length}"
    full = digits[1:].ljust(32, "0")
    groups = [f"{int(full[i:i + 4], 16):x}" for i in range(0, 32, 4)]
    zeros = [next((n for n, g in enumerate(groups[i:]) if g != "0"), 8 - i) for i in range(8)]
    most = max(zeros)
    if most > 1:
        at = zeros.index(most)
        return f"{':'.join(groups[:at])}::{':'.join(groups[at + most:])}/{length}"
    return f"{':'.join(groups)}/{length}"


@F.pandas_udf(StringType())
def _digits(texts: pd.Series) -> pd.Series:
    return texts.map(address_digits)


@F.pandas_udf(StringType())
def _names(digits: pd.Series, lengths: pd.Series) -> pd.Series:
    return pd.Series([network_name(d, n) for d, n in zip(digits, lengths, strict=True)], dtype=object)


def network_traffic(log: DataFrame, share: Decimal = SHARE) -> DataFrame:
    """Networks that hold ``share`` of all hits or more outside the longer networks listed.

    Hits are counted per address text before texts are read as addresses, so each is read
    once. Each turn adds the counts up to the next shorter prefix; hits of listed
    networks stay out of ``own_hits`` and in ``hits``.
    """
    addresses = stored(count_one_dimension(log, "IP").select(_digits("IP").alias("digits"), "Counter").where(
        "digits is not null").groupBy("digits").agg(F.sum("Counter").alias("hits")), "addresses")
    total = addresses.agg(F.sum("hits")).first()[0] or 0
    family, open_, listed = F.substring("digits", 1, 1), addresses.withColumn("own_hits", F.col("hits")), []
    for lengths in zip(*LENGTHS.values(), strict=True):
        length = F.when(family == "4", lengths[0]).otherwise(lengths[1])
        networks = stored(open_.select(F.substring("digits", F.lit(1), 1 + (length / 4).cast("int")).alias("digits"),
                                       "own_hits", "hits").groupBy("digits").agg(
            F.sum("own_hits").alias("own_hits"), F.sum("hits").alias("hits")), "networks")
        dominant = F.col("own_hits") >= F.lit(share) * total
        listed.append(networks.where(dominant).withColumn("length", length))
        open_ = networks.withColumn("own_hits", F.when(dominant, 0).otherwise(F.col("own_hits")))
    found = listed[0]
    for level in listed[1:]:
        found = found.unionByName(level)
    return found.select(_names("digits", "length").alias("network"), "own_hits", "hits")
