"""Keyed permutations of any finite domain, using a Feistel network with cycle walking."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from typing import TypeVar

Symbol = TypeVar("Symbol")

_ROUNDS = 10


class FeistelPermuter:
    """Maps values to pseudonyms in the same domain, or reverses the mapping if ``undo`` is set.

    The key defines a secret cyclic ordering of the domain, and each value maps to its successor.
    Unlike plain encryption, this ensures that no value maps to itself.
    """

    def __init__(self, key: bytes, undo: bool = False):
        if not key:
            raise ValueError("pseudonyms need a key")
        self._key = hashlib.sha256(key).digest()
        self._step = -1 if undo else 1

    def _feistel(
        self, value: int, domain_size: int, tweak: str, backwards: bool
    ) -> int:
        """Permute over the enclosing square domain, cycle walking until the value is in range."""
        modulus = math.isqrt(domain_size - 1) + 1
        digest_size = modulus.bit_length() // 8 + 16

        def round_function(round_index: int, half: int) -> int:
            message = f"{tweak}|{domain_size:x}|{round_index}|{half:x}".encode()
            return int.from_bytes(
                hashlib.shake_256(self._key + message).digest(digest_size), "big"
            )

        while True:
            left, right = divmod(value, modulus)
            for round_index in range(_ROUNDS):
                if backwards:
                    left, right = (
                        right - round_function(_ROUNDS - 1 - round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < domain_size:
                return value

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Pseudonymize an integer below ``domain_size``, using one permutation per ``tweak``."""
        position = self._feistel(value, domain_size, tweak, backwards=False)
        return self._feistel(
            (position + self._step) % domain_size, domain_size, tweak, backwards=True
        )

    def symbols(
        self,
        symbols: Sequence[Symbol],
        alphabets: Sequence[Sequence[Symbol]],
        tweak: str,
    ) -> list[Symbol]:
        """Pseudonymize a sequence as a single value, preserving each position's alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(value, math.prod(map(len, alphabets)), tweak)
        replacements = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            replacements.append(alphabet[index])
        return replacements[::-1]
