"""Replace personal data with pseudonyms.

A pseudonym is the HMAC-SHA-256 of the stripped, lower-cased value. Without the secret it can be neither
reversed nor confirmed by guessing. Records of one person can still be linked, so this is not anonymization.
"""

from __future__ import annotations

import hashlib
import logging
import os
import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmill.functions.text import empty_to_null, fold
from trialmill.operators.skew import salted_join
from trialmill.session import small_table

log = logging.getLogger(__name__)

# Spark redacts settings with "secret" in their name from its logs.
SECRET_SETTING = "spark.trialmill.masking.secret"
SECRET_VARIABLE = "TRIALMILL_MASKING_SECRET"

CONTACT_PSEUDONYMS = {
    "contact_name": "name_pseudonym",
    "contact_email": "email_pseudonym",
    "contact_phone": "phone_pseudonym",
}

_EPHEMERAL_SECRET = secrets.token_hex(32)


def get_masking_secret(spark: SparkSession) -> str:
    """Return the secret from the Spark config or the environment, falling back to a random per-process secret."""
    secret = spark.conf.get(SECRET_SETTING, None) or os.environ.get(SECRET_VARIABLE)
    if not secret:
        log.warning(
            "%s is not set, so these pseudonyms will not match those of any other run",
            SECRET_VARIABLE,
        )
    return secret or _EPHEMERAL_SECRET


def pseudonymize(
    df: DataFrame, column_mapping: Mapping[str, str], secret: str
) -> DataFrame:
    """Replace each source column in ``column_mapping`` with its pseudonym column. Blank values become null."""
    pads = _hmac_key_pads(df.sparkSession, secret)

    def hmac(value: Column) -> Column:
        inner_hash = F.unhex(F.sha2(F.concat(pads["inner"], value.cast("binary")), 256))
        return F.sha2(F.concat(pads["outer"], inner_hash), 256)

    return df.withColumns(
        {
            target_col: hmac(empty_to_null(fold(source_col)))
            for source_col, target_col in column_mapping.items()
        }
    ).drop(
        *[
            source_col
            for source_col in column_mapping
            if source_col not in column_mapping.values()
        ]
    )


def with_contact_counts(masked: DataFrame) -> DataFrame:
    """Add ``records_of_contact``: the number of records with the same email pseudonym, or 0 if it is null."""
    keyed = masked.withColumn("contact", F.coalesce("email_pseudonym", F.lit("")))
    counts = keyed.groupBy("contact").agg(
        F.count("email_pseudonym").alias("records_of_contact")
    )
    return salted_join(keyed, counts, ["contact"], ["record_id"]).drop("contact")


def _hmac_key_pads(spark: SparkSession, secret: str) -> Column:
    """Return the two RFC 2104 padded keys as a scalar subquery, since literals leak into query plans and logs."""
    if not secret:
        raise ValueError("the masking secret must not be empty")
    block_size, key = hashlib.sha256().block_size, secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > block_size else key).ljust(
        block_size, b"\0"
    )
    pads = [bytes(byte ^ mask for byte in key) for mask in (0x36, 0x5C)]
    return (
        small_table(spark, [pads], "inner binary, outer binary")
        .select(F.struct("*"))
        .scalar()
    )
