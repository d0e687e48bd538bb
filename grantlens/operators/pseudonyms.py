"""Pseudonyms for people that keep joins and figures intact.

Text ids become keyed hashes.  Number ids stay numbers: a keyed permutation of
all 64-bit values (a Feistel network) gives different ids different pseudonyms.
Without the secret neither can be computed.
"""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 4
_LOW = (1 << 32) - 1


def _key(secret: str, purpose: str) -> str:
    return hmac.new(secret.encode(), purpose.encode(), hashlib.sha256).hexdigest()


def text_pseudonym(secret: str, kind: str, value: str | Column) -> Column:
    """The pseudonym of a text; equal texts of one ``kind`` share it, null stays null."""
    inner, outer = _key(secret, f"{kind}/inner"), _key(secret, f"{kind}/outer")
    text = F.col(value) if isinstance(value, str) else value
    return F.sha2(F.concat(F.lit(outer), F.sha2(F.concat(F.lit(inner), text), 256)), 256)


def number_pseudonym(secret: str, kind: str, value: str | Column) -> Column:
    """The pseudonym of a long, itself a long; null stays null."""
    number = F.col(value) if isinstance(value, str) else value
    keys = F.array(*[F.lit(_key(secret, f"{kind}/{i}")) for i in range(ROUNDS)])
    halves = F.struct(F.shiftrightunsigned(number, 32).alias("left"), number.bitwiseAND(F.lit(_LOW)).alias("right"))

    def mixed(pair: Column, key: Column) -> Column:
        digest = F.sha2(F.concat(key, pair["right"].cast("string")), 256)
        scrambled = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
        return F.struct(pair["right"].alias("left"), pair["left"].bitwiseXOR(scrambled).alias("right"))

    return F.when(number.isNotNull(), F.aggregate(
        keys, halves, mixed, lambda pair: F.shiftleft(pair["left"], 32).bitwiseOR(pair["right"])))
