import os
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lintel.llm.piece_model import BYTE, NORMAL, PieceModel
from lintel.llm.prefix_table import SentencePieceCodec
from lintel.llm.queries import (
    TOKENIZER_MODEL_FILE,
    load_tokenizer_model,
    sentencepiece_round_trip,
)
from lintel.llm.tokens import decode, encode
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def codec():
    return SentencePieceCodec(load_tokenizer_model())


REPEAT_RUN_STRATEGY = st.tuples(
    st.sampled_from([*" ▁-=.*ae0\n", "the", "<s>", "<0x41>"]), st.integers(1, 40)
)


@given(
    st.text()
    | st.lists(REPEAT_RUN_STRATEGY).map(
        lambda runs: "".join(fragment * count for fragment, count in runs)
    )
)
@settings(deadline=None, max_examples=500)
def test_encode_matches_sentencepiece(codec, library, text):
    assert codec.encode(text).tolist() == library.encode(text)


def test_encode_matches_sentencepiece_for_all_pieces_and_adjacent_pairs(codec, library):
    pieces = load_tokenizer_model().pieces
    texts = [*pieces, *map("".join, pairwise(pieces))]
    assert [codec.encode(text).tolist() for text in texts] == library.encode(texts)


@given(
    st.lists(
        st.integers(0, 300)
        | st.integers(0, 31_999)
        | st.sampled_from([1, 35, 259, 28705])
    )
)
@settings(deadline=None, max_examples=500)
def test_decode_matches_sentencepiece(codec, library, ids):
    assert codec.decode(np.array(ids, np.int32)) == library.decode(ids)


@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=4), st.integers(0, 3), min_size=1
    ),
    st.text("abc"),
)
@settings(deadline=None, max_examples=300)
def test_prefix_table_matches_greedy_bpe_for_any_vocabulary(scores, text):
    pieces = (*scores, *(f"<0x{byte:02X}>" for byte in b"abc"))
    piece_types = (NORMAL,) * len(scores) + (BYTE,) * 3
    codec = SentencePieceCodec(
        PieceModel(pieces, (*scores.values(), 0, 0, 0), piece_types, False, "?")
    )
    tokens = list(text)
    while merges := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(pairwise(tokens))
        if a + b in scores
    ]:
        i = min(merges)[1]
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    expected = [
        token if token in scores else f"<0x{ord(token):02X}>" for token in tokens
    ]
    assert [pieces[token_id] for token_id in codec.encode(text)] == expected


def test_edge_case_rows_round_trip(table, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 50_000, "yy"), "ab" * 50_000]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs = table(DOCS_SCHEMA, rows).selectExpr("*", "'stale' AS token_ids")
    expected = [
        (doc_id, text, library.encode(text or ""), text or "") for doc_id, text in rows
    ]
    assert_rows_equal(
        decode(encode(docs, load_tokenizer_model()), load_tokenizer_model()), expected
    )
    assert encode(table(DOCS_SCHEMA, []), load_tokenizer_model()).collect() == []


def test_invalid_utf8_is_replaced(spark, library):
    # Synthetic input with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert encode(docs, load_tokenizer_model()).first().token_ids == library.encode(
        "a�b"
    )


def test_unknown_ids_decode_to_null(table):
    token_ids_df = table(
        "token_ids array<int>", [(None,), ([],), ([32_000],), ([-1],), ([None, 300],)]
    )
    assert [
        row.decoded for row in decode(token_ids_df, load_tokenizer_model()).collect()
    ] == ["", "", None, None, None]


def test_rejects_model_with_lossy_normalisation(model_file, tmp_path):
    # Appending an empty normaliser entry restores the default of collapsing whitespace.
    (tmp_path / "other.model").write_bytes(model_file.read_bytes() + b"\x1a\x00")
    with pytest.raises(ValueError, match="squeezes spaces"):
        PieceModel.load(tmp_path / "other.model")


def test_round_trip_query_matches_sentencepiece(spark, small_dir, library):
    expected = []
    for doc_id, text in collect_sorted_rows(
        run_sql("SELECT doc_id, text FROM documents", small_dir)
    ):
        ids = library.encode(text)
        digests = (
            sha256(s.encode()).hexdigest()
            for s in (",".join(map(str, ids)), library.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(sentencepiece_round_trip(spark, small_dir), expected)
