"""Synthetic test texts and brute-force reference implementations of the corpus operators."""

import random
import re
from itertools import combinations

DOCS_SCHEMA = "doc_id long, text string"
_SYLLABLES = {
    "xx": ["ka", "mi", "to", "su", "ne", "ro", "ha", "yu"],
    "yy": ["brö", "sch", "ung", "eit", "ä", "pf", "lich", "zw"],
    "zz": ["да", "ни", "ло", "ве", "ст", "ко", "ра", "мы"],
}

# Null, empty and blank texts, unusual whitespace, a NUL, and UTF-8 characters of up to four bytes.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "Two  Words\n",
    "a b c\x1cd\x85e",
    "nul\0byte",
    "Ärger İstanbul ǅ ß 😀 𝔘 漢字",
    "1 2 3 4 5 6",
]


def words(seed, num_words, language="xx"):
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(num_words)
    ]


def generate_text(seed, num_words, language="xx"):
    return " ".join(words(seed, num_words, language))


def replace_random_words(text, seed, num_replacements=1):
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for position in random.Random(seed).sample(range(len(tokens)), num_replacements):
        tokens[position] = f"edit{seed}x{position}"
    return " ".join(tokens)


def plain_words(text):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def shingles(tokens, width):
    ngrams = [
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width, 0) + 1)
    ]
    return ngrams if tokens else []


def find_connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component by checking all pairs."""
    roots = {node: node for node in nodes}
    for left, right in combinations(roots, 2):
        if roots[left] != roots[right] and has_edge(left, right):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots.update(
                {node: min_root for node, root in roots.items() if root == max_root}
            )
    return roots
