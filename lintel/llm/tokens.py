"""SentencePiece encoding and decoding for DataFrames. Both are row-wise and need no shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from lintel.llm.batches import to_list_array, pieces, make_text_udf
from lintel.llm.frames import column, sanitize_text, with_struct_fields
from lintel.llm.piece_model import PieceModel
from lintel.llm.prefix_table import SentencePieceCodec
from lintel.runtime import ship_package

_codec_cache: WeakKeyDictionary[Broadcast, SentencePieceCodec] = WeakKeyDictionary()


def _get_codec(model: Broadcast) -> SentencePieceCodec:
    """Return the worker's codec, reusing its automaton and word cache while the model is in use."""
    if model not in _codec_cache:
        _codec_cache[model] = SentencePieceCodec(model.value)
    return _codec_cache[model]


def _bind_codec(spark: SparkSession, model: PieceModel, func: Callable) -> Callable:
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    return lambda values: func(_get_codec(broadcast_model), values)


def _encode_batch(codec: SentencePieceCodec, texts: Sequence[str]) -> pa.ListArray:
    ids = [codec.encode(text) for text in texts]
    return to_list_array(np.concatenate(ids), np.array([len(row) for row in ids]))


def _decode_batch(codec: SentencePieceCodec, ids: pa.ListArray) -> pa.StringArray:
    ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
    rows = np.split(ids.flatten().fill_null(-1).to_numpy(), ends[:-1])
    return pa.array([codec.decode(row) for row in rows], pa.string())


def _round_trip_batch(
    codec: SentencePieceCodec, texts: Sequence[str]
) -> pa.StructArray:
    ids = _encode_batch(codec, texts)
    return pa.StructArray.from_arrays(
        [ids, _decode_batch(codec, ids)], ["token_ids", "decoded"]
    )


def encode(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Tokenize each full text into ``token_ids``, replacing any column with that name.

    The IDs match those of the SentencePiece library without sampling or BOS/EOS tokens. Null and
    empty texts produce an empty array. Other columns and duplicate rows are preserved. Empty input
    produces empty output.
    """
    spark = docs.sparkSession
    encode_udf = make_text_udf(
        spark, _bind_codec(spark, model, _encode_batch), "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(sanitize_text(text)))


def decode(docs: DataFrame, model: PieceModel, ids: str = "token_ids") -> DataFrame:
    """Decode each array of token IDs into ``decoded``, replacing any column with that name.

    Null and empty arrays decode to an empty string. Arrays containing a null or an
    out-of-vocabulary ID decode to null. Other columns and duplicate rows are preserved. Empty input
    produces empty output.
    """
    decode_chunk = _bind_codec(docs.sparkSession, model, _decode_batch)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in pieces(batch.value_lengths().fill_null(0).to_numpy()):
                yield decode_chunk(batch[chunk])

    decode_udf = arrow_udf(decode_batches, "string")
    return docs.withColumn("decoded", decode_udf(column(ids)))


def round_trip(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Return the result of ``encode`` followed by ``decode``, using a single Python UDF."""
    spark = docs.sparkSession
    return_type = "struct<token_ids: array<int>, decoded: string>"
    round_trip_udf = make_text_udf(
        spark, _bind_codec(spark, model, _round_trip_batch), return_type
    )
    return with_struct_fields(docs, round_trip_udf(sanitize_text(text)))
