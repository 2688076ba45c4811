"""Hashes of the words of a text, computed for a whole text at a time inside tasks.

A word is a run of letters and digits, in any case; white space and ASCII punctuation separate words, and
every character outside ASCII counts as a letter. Shingles also take other spaces and punctuation as separators
and each character of a script without blanks as a word. Equal words have equal 64-bit hashes in every task.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5
#: Characters of scripts written without blanks (Thai to Khmer, Japanese, Chinese), as ranges of a regular expression.
UNSPACED = ("\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
            "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")

_SEPARATOR, _LETTER, _SYMBOL = 0, 1, 2
_KIND = np.full(256, _LETTER, np.uint8)
_KIND[:128] = [_LETTER if chr(i).isalnum() or chr(i) == "_" else _SEPARATOR if i <= 32 or i == 127 else _SYMBOL
               for i in range(128)]
_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[str, np.ndarray] = {}


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, kept for the longest text so far."""
    if len(_powers.get("up", ())) < n:
        size = 1 << max(16, (n - 1).bit_length())
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def token_hashes(text: str | None, symbols: bool = False, stems: tuple[int, ...] = ()) -> list[np.ndarray]:
    """The hash of each word in order, then for each length in ``stems`` that of the word's first bytes.

    With ``symbols``, runs of punctuation count as words too.
    """
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    n = len(data)
    if not n:
        return [np.zeros(0, np.uint64)] * (1 + len(stems))
    kind = _KIND[data]
    edges = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    starts, ends = np.append(0, edges), np.append(edges, n)
    kept = kind[starts] != _SEPARATOR if symbols else kind[starts] == _LETTER
    starts, ends = starts[kept], ends[kept]
    up, down = _powers_up_to(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=total[1:])
    offset, scale = total[starts], down[starts]
    return [mix((total[ends] - offset) * scale),
            *(mix((total[np.minimum(starts + k, ends)] - offset) * scale + np.uint64(k)) for k in stems)]


@lru_cache(maxsize=None)
def _spaced_character(character: str) -> str:
    """What stands for a character outside ASCII once words are set apart by blanks."""
    if unicodedata.category(character)[0] not in "LMN":
        return " "
    return f" {character} " if re.match(f"[{UNSPACED}]", character) else character


def spaced(text: str) -> str:
    """The text with blanks for spaces and punctuation outside ASCII, and around characters of scripts without blanks."""
    if text.isascii():
        return text
    changes = {ord(c): new for c in set(text) if not c.isascii() and (new := _spaced_character(c)) != c}
    return text.translate(changes) if changes else text


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of every run of ``size`` words.

    A text with fewer words is one shingle; a text without any word has none.
    """
    words = token_hashes(spaced(text or ""))[0]
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = words[:n].copy()
    for i in range(1, size):
        out = out * _MIX + words[i:n + i]
    return np.unique(mix(out))
