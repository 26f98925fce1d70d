"""EIP-55 mixed-case checksum spelling of addresses.

EIP-55 hashes the 40 lower-case hex digits with Keccak-256 (original Keccak padding,
not SHA3-256) and upper-cases digit i when it is a letter and nibble i of the hash is
8 or more. No Keccak is available in the JVM, so this module carries a small Keccak-f[1600]
vectorised over NumPy rows, applied to whole Arrow batches by a pandas UDF.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keccak-f[1600] round constants, rounds 0 to 23 (FIPS 202, section 3.2.5).
_ROUND_CONSTANTS = np.array([
    0x0000000000000001, 0x0000000000008082, 0x800000000000808A, 0x8000000080008000,
    0x000000000000808B, 0x0000000080000001, 0x8000000080008081, 0x8000000000008009,
    0x000000000000008A, 0x0000000000000088, 0x0000000080008009, 0x000000008000000A,
    0x000000008000808B, 0x800000000000008B, 0x8000000000008089, 0x8000000000008003,
    0x8000000000008002, 0x8000000000000080, 0x000000000000800A, 0x800000008000000A,
    0x8000000080008081, 0x8000000000008080, 0x0000000080000001, 0x8000000080008008,
], dtype=np.uint64)

# Rotation offsets r[x][y] of the rho step (FIPS 202, section 3.2.2).
_ROTATIONS = [
    [0, 36, 3, 41, 18],
    [1, 44, 10, 45, 2],
    [62, 6, 43, 15, 61],
    [28, 55, 25, 21, 56],
    [27, 20, 39, 8, 14],
]

_RATE_BYTES = 136  # Keccak-256: capacity 512 bits

# Ship this module's code with the UDF, so Python workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _rotl(v: np.ndarray, n: int) -> np.ndarray:
    if n == 0:
        return v
    return (v << np.uint64(n)) | (v >> np.uint64(64 - n))


def _permute(a: np.ndarray) -> None:
    """Keccak-f[1600] in place on a (5, 5, N) uint64 state indexed [x][y]."""
    for rc in _ROUND_CONSTANTS:
        c = a[:, 0] ^ a[:, 1] ^ a[:, 2] ^ a[:, 3] ^ a[:, 4]
        for x in range(5):
            a[x] ^= (c[(x - 1) % 5] ^ _rotl(c[(x + 1) % 5], 1))[None, :]
        b = np.empty_like(a)
        for x in range(5):
            for y in range(5):
                b[y, (2 * x + 3 * y) % 5] = _rotl(a[x, y], _ROTATIONS[x][y])
        for x in range(5):
            a[x] = b[x] ^ (~b[(x + 1) % 5] & b[(x + 2) % 5])
        a[0, 0] ^= rc


def keccak256_rows(messages: np.ndarray) -> np.ndarray:
    """Keccak-256 of N equal-length messages, given as an (N, L) uint8 array with L < 136.

    Returns an (N, 32) uint8 array of digests.
    """
    n, length = messages.shape
    if length >= _RATE_BYTES:
        raise ValueError("messages must be shorter than one 136-byte block")
    block = np.zeros((n, _RATE_BYTES), dtype=np.uint8)
    block[:, :length] = messages
    block[:, length] ^= 0x01
    block[:, _RATE_BYTES - 1] ^= 0x80
    lanes = block.view("<u8").astype(np.uint64)  # (N, 17)
    state = np.zeros((5, 5, n), dtype=np.uint64)
    for i in range(_RATE_BYTES // 8):
        state[i % 5, i // 5] ^= lanes[:, i]
    _permute(state)
    out = np.stack([state[i % 5, i // 5] for i in range(4)], axis=1)  # (N, 4)
    return out.astype("<u8").view(np.uint8).reshape(n, 32)


def keccak256(data: bytes) -> bytes:
    """Keccak-256 of one short message."""
    arr = np.frombuffer(data, dtype=np.uint8).reshape(1, -1)
    return keccak256_rows(arr)[0].tobytes()


def checksum_addresses(addresses: pd.Series) -> pd.Series:
    """EIP-55 spelling of lower-case '0x' + 40-hex addresses; other values pass through."""
    out = addresses.copy()
    text = addresses.fillna("").astype(str)
    ok = text.str.fullmatch(r"0x[0-9a-f]{40}")
    if not ok.any():
        return out
    digits = text[ok].str.slice(2)
    raw = np.frombuffer("".join(digits).encode("ascii"), dtype=np.uint8).reshape(-1, 40)
    digest = keccak256_rows(raw)
    nibbles = np.empty((raw.shape[0], 40), dtype=np.uint8)
    nibbles[:, 0::2] = digest[:, :20] >> 4
    nibbles[:, 1::2] = digest[:, :20] & 0x0F
    is_letter = raw >= ord("a")
    upper = raw.copy()
    flip = is_letter & (nibbles >= 8)
    upper[flip] -= 32
    spelled = ["0x" + row.tobytes().decode("ascii") for row in upper]
    out.loc[ok] = spelled
    return out


@F.pandas_udf(T.StringType())
def _checksum_udf(addresses: pd.Series) -> pd.Series:
    return checksum_addresses(addresses)


def checksum_address(col: Column) -> Column:
    """EIP-55 spelling of a lower-case address column (Arrow-batched pandas UDF)."""
    return _checksum_udf(col)
