"""Count and ratio features for text, computed with built-in Spark functions and no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.llm.frames import sanitize_text, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
WINDOW_WORDS = 3

# Maps each ratio feature to its (numerator, denominator) count columns.
RATIO_FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}
FEATURES = ("n_words", *RATIO_FEATURES)

_POSITION_BITS = 31


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if it is used in a loop."""
    return F.transform(F.array(value), body)[0]


def _filter_to_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements with a duplicate ``key``. Sorting must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(F.get(sorted_values, i - 1)))
            | (key(value) == key(F.get(sorted_values, i + 1))),
        )

    return _let(F.sort_array(values), keep_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    Windows are first sorted as packed integers, with the hash in the high bits and the position in
    the low bits. Only windows with equal hashes are then compared as text.
    """
    position_mask = 2**_POSITION_BITS - 1

    def get_window(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, WINDOW_WORDS)),
        ]

    def pack_window(start: Column) -> Column:
        return (
            F.xxhash64(*get_window(start)).bitwiseAND(~position_mask).bitwiseOR(start)
        )

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(position_mask).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        )

    def get_positions(window: Column) -> Column:
        return F.sequence(window["start"], window["start"] + WINDOW_WORDS - 1)

    packed_windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), pack_window
    )
    candidates = _filter_to_duplicates(
        packed_windows, lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    duplicates = _filter_to_duplicates(
        F.transform(candidates, unpack_window), lambda window: window["words"]
    )
    positions = F.array_distinct(F.flatten(F.transform(duplicates, get_positions)))
    return F.when(F.size(words) > WINDOW_WORDS, F.size(positions)).otherwise(0)


def _compute_counts(text: Column) -> Column:
    def concat_matches(pattern: str, source: Column) -> Column:
        return F.array_join(F.regexp_extract_all(source, F.lit(pattern), 0), "")

    def build_counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        other_chars = parts["rest"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.length(concat_matches(SYMBOL_PATTERN, other_chars)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_non_letters": F.length(concat_matches(r"[^\p{L}\p{M}]+", other_chars)),
            "n_capitals": F.length(concat_matches(r"\p{Lu}+", other_chars)),
            "n_digits": F.length(concat_matches(r"\p{Nd}+", other_chars)),
            "n_stops": F.length(concat_matches(r"[.!?]+", other_chars)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    parts = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # No character class above counts a-z or whitespace, so strip them once up front.
        concat_matches(r"[^a-z\x20\x09-\x0D]+", text).alias("rest"),
    )
    return _let(parts, build_counts)


def add_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts and ``RATIO_FEATURES`` for each full text, replacing columns with those names.

    Words are separated by ASCII whitespace. ``word_chars`` counts their code points and
    ``n_symbols`` those matching ``SYMBOL_PATTERN``. ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line. ``n_repeat_words`` counts the words in three-word windows that occur
    more than once. All statistics are 0 for null or empty text.
    """
    ratios = {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in RATIO_FEATURES.items()
    }
    return with_struct_fields(docs, _compute_counts(sanitize_text(text))).withColumns(
        ratios
    )
