"""Per-code-point tables for vectorised text work in numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Code points above this hold no letters that a language is written in.
LIMIT = 0x33480

#: First code point of each run of a script's letters; a run ends where the next begins.
SCRIPT_STARTS = [
    (0x0000, "latin"),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "armenian"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0900, "indic"),
    (0x0E00, "thai_lao"),
    (0x0F00, "other"),
    (0x10A0, "georgian"),
    (0x1100, "hangul"),
    (0x1200, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, "other"),
    (0x3040, "kana"),
    (0x3100, "han"),
    (0xA000, "other"),
    (0xAC00, "hangul"),
    (0xD800, "other"),
    (0xF900, "han"),
    (0xFB00, "latin"),
    (0xFB10, "other"),
    (0xFB1D, "hebrew"),
    (0xFB50, "arabic"),
    (0xFE00, "other"),
    (0xFE70, "arabic"),
    (0xFF00, "latin"),
    (0xFF66, "kana"),
    (0xFFA0, "hangul"),
    (0x10000, "other"),
    (0x20000, "han"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})


@lru_cache(maxsize=1)
def tables() -> tuple[np.ndarray, np.ndarray]:
    """Return (lower, script): the lower-case code point of each letter, 0 for anything
    else, and the index in ``SCRIPTS`` of each code point."""
    lower = np.zeros(LIMIT, np.uint32)
    for i in range(LIMIT):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            lower[i] = ord(low) if len(low) == 1 else i
    starts = [s for s, _ in SCRIPT_STARTS]
    names = np.array([SCRIPTS.index(n) for _, n in SCRIPT_STARTS], np.uint8)
    script = names[np.searchsorted(starts, np.arange(LIMIT), side="right") - 1]
    return lower, script


def letters(text: str) -> np.ndarray:
    """Lower-case code points of ``text``, one for each of its code points, 0 where it is no letter."""
    raw = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    lower, _ = tables()
    return np.where(raw < LIMIT, lower[np.minimum(raw, LIMIT - 1)], 0)
