"""Column protection with JVM-side expressions: keyed digests and AES encryption.

* ``hmac_sha256`` is the standard HMAC construction written with two nested
  ``sha2`` calls over binary concatenations; the padded key blocks are
  computed once on the driver from the key, so nothing runs outside the JVM per row.
* ``encrypt`` / ``decrypt`` use AES-GCM (authenticated, random IV) and return
  base64 text.  ``legacy_encrypt`` / ``legacy_decrypt`` read and write an older
  format kept only for migration: AES-CBC with the key as IV, plaintext padded
  with 1 to 16 NUL bytes, ciphertext as lower-case hex, then base64.  Spark's
  CBC always uses PKCS padding, so the legacy format is derived from it:
  encrypting adds one full PKCS block, which is dropped with the IV; decrypting
  appends the PKCS block that the legacy text lacks, obtained by encrypting
  empty input with the last cipher block as IV.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def _key_block(key: bytes) -> bytes:
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    return key.ljust(_BLOCK, b"\x00")


def hmac_sha256(text: Column, key: bytes) -> Column:
    """Lower-case hex HMAC-SHA256 of the UTF-8 bytes of ``text``; NULL stays NULL."""
    block = _key_block(key)
    inner_pad = bytes(b ^ 0x36 for b in block)
    outer_pad = bytes(b ^ 0x5C for b in block)
    inner = F.unhex(F.sha2(F.concat(F.lit(bytearray(inner_pad)), F.encode(text, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(bytearray(outer_pad)), inner), 256)


def _b64_text(b: Column) -> Column:
    return F.regexp_replace(F.base64(b), "[\r\n]", "")


def encrypt(text: Column, key: bytes) -> Column:
    """AES-GCM ciphertext of the UTF-8 text as base64 (IV included); NULL stays NULL."""
    return _b64_text(F.aes_encrypt(F.encode(text, "UTF-8"), F.lit(bytearray(key)), F.lit("GCM")))


def decrypt(token: Column, key: bytes) -> Column:
    """Inverse of :func:`encrypt`; NULL for NULL, malformed or wrongly keyed input."""
    plain = F.try_aes_decrypt(F.try_to_binary(token, F.lit("base64")), F.lit(bytearray(key)), F.lit("GCM"))
    return F.decode(plain, "UTF-8")


def cbc_raw_encrypt(data: Column, key: bytes, iv: bytes) -> Column:
    """AES-CBC without padding of binary ``data`` whose length is a multiple of 16."""
    out = F.aes_encrypt(data, F.lit(bytearray(key)), F.lit("CBC"), F.lit("PKCS"), F.lit(bytearray(iv)))
    return F.substring(out, 17, F.length(out) - 32)


def cbc_raw_decrypt(data: Column, key: bytes, iv: bytes) -> Column:
    """Inverse of :func:`cbc_raw_encrypt`; NULL when ``data`` is not whole blocks."""
    k = F.lit(bytearray(key))
    last = F.substring(data, F.length(data) - 15, 16)
    tail = F.aes_encrypt(F.lit(bytearray(b"")), k, F.lit("CBC"), F.lit("PKCS"), last)
    padded_block = F.substring(tail, 17, 16)
    whole = F.concat(F.lit(bytearray(iv)), data, padded_block)
    ok = (F.length(data) > 0) & (F.length(data) % 16 == 0)
    return F.when(ok, F.try_aes_decrypt(whole, k, F.lit("CBC"), F.lit("PKCS")))


def legacy_encrypt(text: Column, key: bytes) -> Column:
    """The legacy format: AES-CBC (IV = key) of the text padded with 1 to 16 NULs, hex, base64."""
    raw = F.encode(text, "UTF-8")
    pad = F.lit(16) - F.length(raw) % 16
    padded = F.concat(raw, F.unhex(F.repeat(F.lit("00"), pad)))
    cipher = cbc_raw_encrypt(padded, key, key)
    return _b64_text(F.encode(F.lower(F.hex(cipher)), "UTF-8"))


def legacy_decrypt(token: Column, key: bytes) -> Column:
    """Read the legacy format; trailing NULs are stripped.  NULL for malformed input."""
    hex_text = F.decode(F.try_to_binary(token, F.lit("base64")), "UTF-8")
    cipher = F.try_to_binary(hex_text, F.lit("hex"))
    plain = F.decode(cbc_raw_decrypt(cipher, key, key), "UTF-8")
    return F.regexp_replace(plain, "\u0000+$", "")
