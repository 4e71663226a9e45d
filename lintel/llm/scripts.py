"""Detect a text's scripts, such as Latin or Cyrillic, from the Unicode names of its letters."""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Sequence
from functools import cache

# Minimum share of a text's letters for a main script. Excludes incidental use, like a quoted name.
MIN_SCRIPT_SHARE = 0.05


@cache
def _get_script(char: str) -> str | None:
    """Return a letter's script after normalizing styled variants, or None for a non-letter."""
    base_char = unicodedata.normalize("NFKD", char)[0]
    return unicodedata.name(base_char, "UNNAMED").split()[0] if char.isalpha() else None


def compute_script_shares(text: str) -> dict[str, float]:
    """Return the share of a text's letters in each script, or an empty dict if it has no letters."""
    if text.isascii():
        return {"LATIN": 1.0} if any(map(str.isalpha, text)) else {}
    scripts = set(map(_get_script, set(text))) - {None}
    if len(scripts) < 2:
        return dict.fromkeys(scripts, 1.0)
    counts = Counter(filter(None, map(_get_script, text)))
    return {script: count / counts.total() for script, count in counts.items()}


def detect_main_scripts(texts: Sequence[str]) -> list[list[str]]:
    """Return the scripts that make up at least ``MIN_SCRIPT_SHARE`` of each text's letters."""
    return [
        [
            script
            for script, share in compute_script_shares(text).items()
            if share >= MIN_SCRIPT_SHARE
        ]
        for text in texts
    ]
