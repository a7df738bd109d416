"""Splitting texts into lower-case terms."""

from __future__ import annotations

from collections.abc import Callable


def splitter(digits: bool) -> Callable[[bytes], list[bytes]]:
    """A function that cuts UTF-8 text into its maximal runs of letters.

    Letters are A-Z in lower case, a-z and every character outside ASCII, which
    stays as it is; with ``digits`` 0-9 belong to terms too.  All other
    characters separate terms.
    """

    def stands_for(byte: int) -> int:
        if chr(byte) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ":
            return byte + 32
        inside = byte >= 0x80 or chr(byte).isalpha() or (digits and chr(byte).isdigit())
        return byte if inside else ord(" ")

    table = bytes(map(stands_for, range(256)))
    return lambda text: text.translate(table).split()
