"""Keyed permutations of any finite range, based on Black and Rogaway, "Ciphers with Arbitrary
Finite Domains" (2002): a balanced Feistel network, with cycle walking to keep results in range.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from hashlib import sha256, shake_256
from math import isqrt, prod

ROUNDS = 10


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation for each domain size and tweak, or its inverse if ``inverse`` is set.

    Each value is encrypted, incremented and decrypted. This arranges all values in a single
    secret cycle, so no value is its own pseudonym.
    """

    key: bytes = field(repr=False)
    inverse: bool = False

    def of_number(self, number: int, size: int, tweak: str) -> int:
        """Permute an integer within the range ``[0, size)``."""
        network = _FeistelNetwork(
            sha256(self.key).digest() + sha256(tweak.encode()).digest(), size
        )
        step = -1 if self.inverse else 1
        return network.decipher((network.encipher(number) + step) % size)

    def of_characters(self, text: str, alphabets: Sequence[str], tweak: str) -> str:
        """Map ``text`` to another string drawn from the same per-position alphabets."""
        number = 0
        for character, alphabet in zip(text, alphabets, strict=True):
            number = number * len(alphabet) + alphabet.index(character)
        number = self.of_number(number, prod(map(len, alphabets)), tweak)
        chars = []
        for alphabet in reversed(alphabets):
            number, index = divmod(number, len(alphabet))
            chars.append(alphabet[index])
        return "".join(reversed(chars))


class _FeistelNetwork:
    def __init__(self, seed: bytes, size: int):
        self._size, self._side = size, isqrt(size - 1) + 1
        # Sixteen extra bytes make modulo bias negligible.
        self._width = self._side.bit_length() // 8 + 17
        self._seed = seed + size.to_bytes(2 * self._width)

    def encipher(self, number: int) -> int:
        while True:
            left, right = divmod(number, self._side)
            for round_no in range(ROUNDS):
                left, right = (
                    right,
                    (left + self._scrambled(round_no, right)) % self._side,
                )
            if (number := left * self._side + right) < self._size:
                return number

    def decipher(self, number: int) -> int:
        while True:
            left, right = divmod(number, self._side)
            for round_no in reversed(range(ROUNDS)):
                left, right = (
                    right - self._scrambled(round_no, left)
                ) % self._side, left
            if (number := left * self._side + right) < self._size:
                return number

    def _scrambled(self, round_no: int, half_block: int) -> int:
        message = self._seed + bytes([round_no]) + half_block.to_bytes(self._width)
        return int.from_bytes(shake_256(message).digest(self._width))
