"""Terms of a text: runs of letters, optionally with further characters, as lower-cased bytes."""

from __future__ import annotations

LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
DIGITS = b"0123456789"


def term_table(characters: bytes = LETTERS) -> bytes:
    """For ``bytes.translate``: lowers A-Z, keeps ``characters`` and everything beyond ASCII, and blanks the rest.

    Splitting the translated UTF-8 text gives its terms.
    """
    return bytes(code if code > 127 or code in characters else 32 for code in range(256)).lower()
