"""De-identification and encryption expressions.

Hashing is Spark's native ``sha2`` over the identifier's UTF-8 text, equal to
``hashlib.sha256(id.encode()).hexdigest()``.  It is unsalted, so the output is
pseudonymised rather than anonymised: anyone who can guess an identifier can
recompute its hash.

Encryption uses ``aes_encrypt`` in GCM mode, which is authenticated: a wrong
key or a tampered ciphertext never decrypts to readable rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from curata.functions._col import as_col

MASK_SUFFIX = "*****"


def mask_name(c: Column | str) -> Column:
    """First code point of the name followed by five asterisks; an empty name
    gives null and null stays null."""
    c = as_col(c)
    return F.when(F.length(c) > 0, F.concat(F.substring(c, 1, 1), F.lit(MASK_SUFFIX)))


def hash_id(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the identifier text."""
    return F.sha2(as_col(c).cast("string"), 256)


def hmac_sha256(spark: SparkSession, c: Column | str, key: bytes) -> Column:
    """Lower-case hex HMAC-SHA-256 of the text under ``key``; null stays null.

    Unlike :func:`hash_id`, nobody without the key can recompute it from a guessed text.
    """
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (secret(spark, bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.encode(as_col(c), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


# JSON formats that keep every microsecond of timestamp columns.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def secret(spark: SparkSession, key: bytes) -> Column:
    """The key as a subquery, so that no query plan, and so no event log, spells it out."""
    return spark.createDataFrame([(key,)], "key BINARY").scalar()


def encrypt(c: Column | str, key: Column) -> Column:
    """AES-GCM ciphertext of text or bytes."""
    return F.aes_encrypt(as_col(c), key, F.lit("GCM"))


def decrypt(c: Column | str, key: Column) -> Column:
    """Plain bytes of :func:`encrypt`, null when the key is wrong."""
    return F.try_aes_decrypt(as_col(c), key, F.lit("GCM"))


def encrypt_row(cols: list[str], key: Column) -> Column:
    """AES-GCM ciphertext of the row's columns serialised as JSON."""
    return encrypt(F.to_json(F.struct(*cols), JSON_OPTIONS), key)


def decrypt_row(c: Column | str, key: Column) -> Column:
    """Plaintext JSON of :func:`encrypt_row`, null when the key is wrong."""
    return decrypt(c, key).cast("string")
