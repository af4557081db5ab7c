"""HMAC-SHA256 (RFC 2104) implemented with Spark's ``sha2``.

Keys are passed as columns, never as literals, so they cannot leak into query plans or logs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# SHA-256 block size and the ipad and opad bytes from RFC 2104.
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def hmac_key(secret: Column) -> Column:
    """Derive the padded keys for ``hmac_sha256`` from a secret of any length. Compute once per secret, not per message."""
    secret_bytes = secret.cast("binary")
    key_hex = F.when(
        F.length(secret_bytes) > _BLOCK_BYTES, F.sha2(secret_bytes, 256)
    ).otherwise(F.hex(secret_bytes))
    hex_bytes = F.regexp_extract_all(
        F.rpad(key_hex, 2 * _BLOCK_BYTES, "0"), F.lit("(..)")
    )
    return F.struct(
        _xor(hex_bytes, _INNER_PAD).alias("inner"),
        _xor(hex_bytes, _OUTER_PAD).alias("outer"),
    )


def hmac_sha256(key: Column, message: Column) -> Column:
    """Return the signature of the raw bytes of ``message`` as a lowercase hex string."""
    inner_digest = F.unhex(F.sha2(F.concat(key["inner"], message.cast("binary")), 256))
    return F.sha2(F.concat(key["outer"], inner_digest), 256)


def _xor(hex_bytes: Column, pad: int) -> Column:
    def xor_byte(hex_byte: Column) -> Column:
        return F.lpad(
            F.hex(F.conv(hex_byte, 16, 10).cast("int").bitwiseXOR(pad)), 2, "0"
        )

    return F.unhex(F.array_join(F.transform(hex_bytes, xor_byte), ""))
