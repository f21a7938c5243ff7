"""Keyed digests of personal data, computed with built-in hash expressions.

HMAC-SHA-256(K, m) = SHA256((K' xor opad) || SHA256((K' xor ipad) || m)), with K' the key padded
to the 64-byte block (or hashed first when longer). The two padded keys are constants of the run,
so the whole digest is two ``sha2`` calls per value and stays inside codegen.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def _padded_keys(key: str) -> tuple[bytes, bytes]:
    raw = key.encode("utf-8")
    if len(raw) > _BLOCK:
        raw = hashlib.sha256(raw).digest()
    raw = raw.ljust(_BLOCK, b"\0")
    inner = bytes(b ^ 0x36 for b in raw)
    outer = bytes(b ^ 0x5C for b in raw)
    return inner, outer


def hmac_sha256_hex(value: Column, key: str) -> Column:
    """Lower-case hex HMAC-SHA-256 of the UTF-8 bytes of ``value`` under ``key``; NULL stays NULL."""
    inner, outer = _padded_keys(key)
    inner_digest = F.unhex(F.sha2(F.concat(F.lit(inner), F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(outer), inner_digest), 256)
