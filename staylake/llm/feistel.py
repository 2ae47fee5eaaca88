"""Keyed permutations over integer ranges of arbitrary size."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass

FEISTEL_ROUNDS = 10


@dataclass(frozen=True)
class KeyedPermutation:
    """Map each value to its successor in a secret order, or its predecessor if ``direction`` is -1.

    The order comes from a Feistel network over the smallest square domain that covers the range,
    with cycle walking until the output is in range (Black and Rogaway, "Ciphers with arbitrary
    finite domains", 2002). Taking the successor in that order ensures no value maps to itself.
    """

    key: bytes
    direction: int = 1

    def move(self, value: int, size: int, domain: str) -> int:
        """Permute a value in ``range(size)``. Each ``domain`` uses a separate permutation."""
        keyed_hash = hashlib.blake2b(
            f"{domain}/{size}/".encode(), key=hashlib.sha256(self.key).digest()
        )
        rank = _feistel(keyed_hash, value, size, sign=1)
        return _feistel(keyed_hash, (rank + self.direction) % size, size, sign=-1)

    def move_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], domain: str
    ) -> list:
        """Permute a sequence as one mixed-radix number, keeping each symbol within its alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.move(value, math.prod(map(len, alphabets)), domain)
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]


def _feistel(keyed_hash: hashlib.blake2b, value: int, size: int, sign: int) -> int:
    """Apply the Feistel network with cycle walking, or its inverse if ``sign`` is -1."""
    modulus = math.isqrt(size - 1) + 1
    halves = list(divmod(value, modulus))
    while True:
        for round_index in range(FEISTEL_ROUNDS)[::sign]:
            target_half = round_index % 2
            round_hash = keyed_hash.copy()
            round_hash.update(b"%d/%d" % (round_index, halves[1 - target_half]))
            halves[target_half] = (
                halves[target_half] + sign * int.from_bytes(round_hash.digest())
            ) % modulus
        value = halves[0] * modulus + halves[1]
        if value < size:
            return value
