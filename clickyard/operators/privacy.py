"""Redaction, personal-data detection, field encryption and anonymous profiles."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyard.schemas import REDACTED

# An address: local part, '@' or its URL-encoded form '%40' (any case),
# then a domain label followed by one or more '.label' groups.
EMAIL_IN_TEXT_PATTERN = r"[A-Za-z0-9._%+-]+(?:@|%40)[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"

# The same test, anchored at the separator: text holds an address exactly when one
# local-part character stands right before '@' or '%40' and a domain follows, since
# any longer local part ends with such a character.  Searching for this form takes
# linear time, where the unanchored local part is retried from every position.
_EMAIL_AT_SEPARATOR = r"[A-Za-z0-9._%+-](?:@|%40)[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"


def redact(df: DataFrame, columns=("order_email",), token: str = REDACTED) -> DataFrame:
    """Overwrite the given columns with a fixed token on every row, NULLs included."""
    return df.withColumns({name: F.lit(token) for name in columns})


def contains_email(text: Column | str) -> Column:
    """True when the text holds an address (see EMAIL_IN_TEXT_PATTERN); False for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    has_separator = text.contains("@") | text.contains("%40")
    return F.coalesce(F.when(has_separator, text.rlike(_EMAIL_AT_SEPARATOR)), F.lit(False))


def emails_in_fields(records: DataFrame, fields=("page", "item_url")) -> DataFrame:
    """One row per record and field whose text contains an address: (partition, offset, field)."""
    hits = F.array(*[F.when(contains_email(name), F.lit(name)) for name in fields])
    return (records.select("partition", "offset", F.explode(hits).alias("field"))
            .where(F.col("field").isNotNull()))


def _key_column(df: DataFrame, key: bytes | Column) -> Column:
    """The key as the only value of a small table, since a literal would show in the printed plan."""
    if isinstance(key, Column):
        return key
    return df.sparkSession.createDataFrame([(bytearray(key),)], "key binary").scalar()


def encrypt_fields(df: DataFrame, columns, key: bytes | Column, mode: str = "GCM") -> DataFrame:
    """Replace each column with base64 of its AES encryption; NULL stays NULL.

    GCM draws a fresh initialisation vector per value, so equal inputs give
    different ciphertexts; decrypt with ``aes_decrypt(unbase64(c), key, 'GCM')``.
    """
    key_col = _key_column(df, key)
    return df.withColumns({
        name: F.base64(F.aes_encrypt(F.col(name).cast("binary"), key_col, F.lit(mode)))
        for name in columns})


def decrypt_fields(df: DataFrame, columns, key: bytes | Column, mode: str = "GCM") -> DataFrame:
    """Inverse of :func:`encrypt_fields`."""
    key_col = _key_column(df, key)
    return df.withColumns({
        name: F.aes_decrypt(F.unbase64(F.col(name)), key_col, F.lit(mode)).cast("string")
        for name in columns})


def keyed_token(df: DataFrame, text: Column, key: bytes) -> Column:
    """HMAC-SHA256 of a text in hexadecimal: the same for equal texts, and of no use to guess them without ``key``."""
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (_key_column(df, bytes(k ^ pad for k in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def coarse_profiles(profiles: DataFrame, least_people: int = 10) -> DataFrame:
    """What to publish of each (birth_decade, country_code) so that at least ``least_people`` share it.

    ``profiles`` holds ``person``, ``birth_decade`` and ``country_code``; NULL equals NULL.
    Pairs that fewer people share lose the decade, then also the country, and
    are missing from the output if even then too few people share nothing at all.
    Output: the pair with ``shown_decade`` and ``shown_country``.
    """
    rows = profiles.select("person", "birth_decade", "country_code", F.col("birth_decade").alias("shown_decade"),
                           F.col("country_code").alias("shown_country")).distinct()

    def with_people(rows: DataFrame) -> DataFrame:
        people = rows.groupBy(F.col("shown_decade").alias("_d"), F.col("shown_country").alias("_c")).agg(
            F.count_distinct("person").alias("people"))
        same = F.col("shown_decade").eqNullSafe(F.col("_d")) & F.col("shown_country").eqNullSafe(F.col("_c"))
        return rows.join(people, same).drop("_d", "_c")
    enough, no_decade = F.col("people") >= least_people, F.col("shown_decade").isNull()
    rows = with_people(rows).withColumn("shown_decade", F.when(enough, F.col("shown_decade"))).drop("people")
    rows = with_people(rows).withColumn("shown_country", F.when(enough | ~no_decade, F.col("shown_country"))).drop("people")
    rows = with_people(rows).where(enough | ~no_decade | F.col("shown_country").isNotNull())
    return rows.select("birth_decade", "country_code", "shown_decade", "shown_country").distinct()
