"""Byte-pair encoding (BPE) using a table of each prefix's last token instead of a merge queue.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that the pair's concatenated text encodes to those same two tokens. Each prefix therefore
has a unique last token: the only piece that ends there and is compatible with the last token of the
preceding prefix. An Aho-Corasick automaton finds the pieces that end at each position, and the
token ids are recovered by backtracking through the table.
"""

from __future__ import annotations

import codecs
import math
import re
from collections.abc import Callable
from itertools import pairwise

import ahocorasick
import numpy as np

from lintel.llm.piece_model import BYTE, CONTROL, NORMAL, SPACE, UNKNOWN, PieceModel

# Per-worker cache limits: the number of cached words or token pairs, and the longest word to cache.
MAX_CACHE_ENTRIES = 170_000
MAX_CACHED_LENGTH = 64

_NO_MERGE_SCORE = -math.inf
_WORD = re.compile(" +[^ ]*|[^ ]+")

# SentencePiece emits one replacement character per byte of an invalid UTF-8 sequence.
codecs.register_error("lintel.each_byte", lambda error: ("�", error.start + 1))


class _BoundedCache(dict):
    """Memoizes a function, clearing the whole cache when it reaches the size limit."""

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __missing__(self, key):
        value = self._function(key)
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= MAX_CACHED_LENGTH:
            self[key] = value
        return value


class SentencePieceCodec:
    """Encodes and decodes individual texts. Pieces are stored internally with plain spaces."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._scores: dict[str, float] = {}
        self._ids: dict[str, bytes] = {}
        self._byte_ids: dict[int, bytes] = {}
        self._surfaces = np.full(len(model.pieces), b"", object)
        self._controls = np.array(model.kinds) == CONTROL
        self._automaton = ahocorasick.Automaton()
        for token_id, (piece, score, kind) in enumerate(
            zip(model.pieces, model.scores, model.kinds)
        ):
            if kind == NORMAL:
                piece = piece.replace(SPACE, " ")
                self._scores[piece], self._ids[piece] = (
                    score,
                    np.int32(token_id).tobytes(),
                )
                self._surfaces[token_id] = piece.encode()
                if len(piece) > 1:
                    # Each piece has its own cache of compatibility results, keyed by previous token.
                    self._automaton.add_word(piece, (piece, len(piece) - 1, {}))
            elif kind == BYTE:
                self._byte_ids[int(piece[1:-1], 16)] = np.int32(token_id).tobytes()
                self._surfaces[token_id] = bytes([int(piece[1:-1], 16)])
            elif kind == UNKNOWN:
                self._surfaces[token_id] = model.unknown_surface.encode()
        self._automaton.make_automaton()
        self._histories = _BoundedCache(self._history)
        self._known_pairs = 0
        self._words = _BoundedCache(self._encode_word)

    def _history(self, piece: str) -> list[tuple[str, str, float]] | None:
        """Return a piece's merge history: (first symbol, last symbol, merge score) before each merge.

        The last entry is the fully merged piece. Returns None if the piece's text does not encode
        to the piece itself.
        """
        symbols, history = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, _NO_MERGE_SCORE)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores)
            if best_score == _NO_MERGE_SCORE:
                return None
            history.append((symbols[0], symbols[-1], best_score))
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        return [*history, (piece, piece, _NO_MERGE_SCORE)]

    def _is_compatible(self, prev_piece: str, piece: str) -> bool:
        """Replay the merges of two adjacent pieces and check that no cross-boundary merge wins.

        Ties in score go to the leftmost merge.
        """
        left = self._histories[prev_piece]
        right = self._histories[piece]
        if right is None or not prev_piece:
            return right is not None
        left_idx = right_idx = 0
        while True:
            (_, tail, left_score), (head, _, right_score) = (
                left[left_idx],
                right[right_idx],
            )
            boundary_score = self._scores.get(tail + head, _NO_MERGE_SCORE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score < right_score:
                right_idx += 1
            elif left_score == _NO_MERGE_SCORE:
                return True
            else:
                left_idx += 1

    def _make_room_for_a_pair(self) -> None:
        self._known_pairs = (self._known_pairs + 1) % MAX_CACHE_ENTRIES
        if not self._known_pairs:
            for _, _, pair_cache in self._automaton.values():
                pair_cache.clear()

    def _encode_word(self, word: str) -> bytes:
        """Encode a word and its leading spaces as packed 32-bit token ids."""
        # Each prefix's last token defaults to its last character, even if it is out of vocabulary.
        last_tokens, resolved_end = ["", *word], -1
        for end, (piece, offset, pair_cache) in (
            self._automaton.iter(word) if self._automaton else ()
        ):
            if end > resolved_end:
                prev_piece = last_tokens[end - offset]
                if (compatible := pair_cache.get(prev_piece)) is None:
                    self._make_room_for_a_pair()
                    compatible = pair_cache[prev_piece] = self._is_compatible(
                        prev_piece, piece
                    )
                if compatible:
                    last_tokens[end + 1], resolved_end = piece, end
        ids, length = [], len(word)
        while length:
            piece = last_tokens[length]
            ids.append(
                self._ids.get(piece)
                or b"".join(map(self._byte_ids.get, piece.encode()))
            )
            length -= len(piece)
        return b"".join(reversed(ids))

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids, without BOS or EOS tokens."""
        prefix = " " if text and self._model.dummy_prefix else ""
        words = _WORD.findall(prefix + text.replace(SPACE, " "))
        return np.frombuffer(b"".join(map(self._words.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str | None:
        """Decode token ids to text, or return None if any id is out of vocabulary."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            return None
        # Control tokens produce no text, but a multi-byte character cannot span one.
        is_control = self._controls[ids]
        runs = (
            self._surfaces[run].tolist()
            for run in np.split(ids, np.flatnonzero(is_control))
        )
        text = "".join(b"".join(run).decode(errors="lintel.each_byte") for run in runs)
        has_space_prefix = text and self._model.pieces[
            ids[is_control.argmin()]
        ].startswith(SPACE)
        return text[1:] if has_space_prefix and self._model.dummy_prefix else text
