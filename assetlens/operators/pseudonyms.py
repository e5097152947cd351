"""Keyed pseudonyms, for tables that leave the company."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK = 64


def pseudonym(column: str, kind: str, secret: str) -> Column:
    """HMAC-SHA256 of a text under ``secret``, as 64 hex digits; NULL stays NULL.

    Values of different ``kind`` (serials, people) get unrelated pseudonyms. The key appears in
    query plans, so treat plans and event logs of such a job as confidential as the secret.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = hashlib.sha256(secret.encode()).digest().ljust(_BLOCK, b"\0")
    inner, outer = (bytes(b ^ pad for b in key) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(inner), F.lit(f"{kind}:".encode()), F.col(column).cast("binary"))
    return F.sha2(F.concat(F.lit(outer), F.unhex(F.sha2(message, 256))), 256)


def pseudonymized_audit(audit: DataFrame, secret: str) -> DataFrame:
    """The audit with serials and employee ids replaced; owners and users share one set of pseudonyms."""
    return audit.withColumns(
        {
            "serial_number": pseudonym("serial_number", "device", secret),
            "asset_owner": pseudonym("asset_owner", "person", secret),
            "enrolled_user": pseudonym("enrolled_user", "person", secret),
        }
    )
