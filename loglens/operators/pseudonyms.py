"""A log that can be shared: lasting pseudonyms in place of client addresses.

There are few enough addresses to try them all, so a plain digest would not hide them. A
pseudonym is a digest keyed with a secret instead: whoever lacks the secret can neither
work an address out nor test a guess, while one secret names a client alike in every run.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.text import clean_report_key
from loglens.operators.quality import distinct_parsed

#: Spark setting with the secret. Spark hides settings of such names from its logs.
SECRET_SETTING = "spark.loglens.pseudonyms.secret"


def session_secret(spark: SparkSession) -> str:
    """The secret named by the session's settings, or a new random one that is never kept."""
    return spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)


def pseudonym(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of ``value`` in lowercase hex; null stays null.

    The secret travels with the function. As an argument of SQL functions it would stand
    in every query plan, and so in Spark's event log.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret that is not empty")
    key = secret.encode("utf-8")

    @F.pandas_udf("string")
    def keyed_digest(values: pd.Series) -> pd.Series:
        codes, distinct = pd.factorize(values)
        names = [hmac.digest(key, v.encode("utf-8"), hashlib.sha256).hex() for v in distinct]
        return pd.Series([names[c] if c >= 0 else None for c in codes], dtype=object)

    return keyed_digest(value)


def pseudonymous_log(log: DataFrame, secret: str) -> DataFrame:
    """Parsed fields of each distinct event, with ``client`` in place of its address.

    Addresses that are equal as report keys (without quotes and white space) share a
    pseudonym, so visits formed from ``client`` and ``agent`` are those of the log itself.
    Raw records are left out, as they hold the address.
    """
    return distinct_parsed(log).select(
        "log_id", "ts", pseudonym(clean_report_key(F.col("clientip")), secret).alias("client"),
        "request", "agent", "referrer", "malformed")
