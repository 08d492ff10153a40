"""Keyed stand-ins for identifiers."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def stand_in(key: str, kind: str, secret: bytes) -> Column:
    """HMAC-SHA256 of an id: the same for equal ids of one kind, and not computable without ``secret``.

    The built-in digests would need the secret as a literal, which query plans
    and event logs show in full. Here it travels inside the serialised function.
    """
    def stand_ins(ids: pd.Series) -> pd.Series:
        keyed = hmac.new(secret, kind.encode() + b":", hashlib.sha256)

        def digest(value: str) -> str:
            state = keyed.copy()
            state.update(value.encode())
            return state.hexdigest()

        return ids.map(digest, na_action="ignore")

    return F.pandas_udf(stand_ins, "string")(F.col(key).cast("string"))
