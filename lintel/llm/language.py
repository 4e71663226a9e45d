"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the character n-grams, up to a maximum length, that two texts have in common, and
is normalised so that self-similarity is 1. The Nyström approximation represents each text by its
kernel values against a small set of landmark texts. A one-vs-rest ridge regression is fitted on
these features for each language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintel.llm.batches import pieces, make_text_udf, text_sizes
from lintel.llm.frames import (
    column,
    unique_column_name,
    stored,
    sanitize_text,
    uniform,
    with_struct_fields,
)
from lintel.llm.scripts import detect_main_scripts, compute_script_shares
from lintel.llm.words import to_code_points, keep_categories

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double>"
_LANDMARK_SCHEMA = "struct<packed: binary, scripts: array<string>>"
# The 32-bit golden ratio constant, which distributes n-grams evenly across hash slots.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# The training sample size is bounded, so a fixed number of tasks is enough.
_TRAINING_TASKS = 16


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length 1 to ``longest`` into ``2 ** slot_bits`` slots.

    Hashing is case-insensitive and treats everything except letters and marks as a space.
    """

    longest: int = 4
    slot_bits: int = 16

    def presence(self, texts: Sequence[str]) -> np.ndarray:
        """Return a boolean matrix with one row per text, marking the slots its n-grams hash to."""
        code_points, offsets = to_code_points(texts, gap=self.longest - 1)
        letters = keep_categories("LM").take(code_points) + np.uint32(1)
        row_offsets = np.repeat(
            np.arange(len(texts)) << self.slot_bits, np.diff(offsets)
        )
        presence = np.zeros(len(texts) << self.slot_bits, bool)
        ngram_hashes = np.zeros(len(row_offsets), np.uint32)
        for shift in range(self.longest):
            ngram_hashes += letters[shift : shift + len(row_offsets)]
            ngram_hashes *= _HASH_MULTIPLIER
            presence[row_offsets + (ngram_hashes >> (32 - self.slot_bits))] = True
        return presence.reshape(len(texts), 1 << self.slot_bits)

    def packed(self, texts: Sequence[str]) -> list[bytes]:
        """Return the rows of ``presence`` packed into bytes, one bit per slot."""
        return [row.tobytes() for row in np.packbits(self.presence(texts), axis=1)]


def _kernel_norms(presence: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row of a presence matrix, as a column vector."""
    return np.sqrt([np.count_nonzero(row) for row in presence]).reshape(-1, 1)


class Landmarks:
    """Reference texts for kernel evaluation, stored as n-gram presence vectors."""

    def __init__(self, spectrum: NgramHasher, packed_rows: Sequence[bytes]) -> None:
        bits = np.unpackbits(np.frombuffer(b"".join(packed_rows), np.uint8))
        presence = bits.reshape(len(packed_rows), 1 << spectrum.slot_bits).view(bool)
        self.spectrum = spectrum
        self.slots = np.flatnonzero(presence.any(axis=0))
        self.present = presence[:, self.slots]
        self.norms = _kernel_norms(presence)

    @cached_property
    def _matrix(self) -> np.ndarray:
        return self.present.T.astype(np.float32)

    def kernel(self, texts: Sequence[str]) -> np.ndarray:
        """Compute the normalised kernel matrix between the texts and the landmarks."""
        presence = self.spectrum.presence(texts)
        overlap_counts = (
            presence.take(self.slots, axis=1).astype(np.float32) @ self._matrix
        )
        return overlap_counts / _kernel_norms(presence) / self.norms.T

    def whitening(self) -> np.ndarray:
        """Return the inverse square root of the landmark kernel matrix, for Nyström features."""
        eigvals, eigvecs = np.linalg.eigh(
            self._matrix.T @ self._matrix / self.norms / self.norms.T
        )
        above_tolerance = eigvals > 1e-9 * eigvals[-1]
        return eigvecs[:, above_tolerance] / np.sqrt(eigvals[above_tolerance])


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier, with the sum over landmarks precomputed in ``weights``.

    Presence features do not capture how much of a text is in each language, so a single foreign
    passage can dominate. If no language reaches ``clear_share`` of the total score, the text is
    split into segments of ``segment_chars`` and their scores are averaged, weighted by letter count.

    The regressions only rank the trained languages, so one is predicted even for text in an unseen
    script. Letters outside the landmarks' ``scripts`` do not count towards any language.
    """

    languages: Sequence[str]
    scripts: Sequence[str]
    spectrum: NgramHasher
    slots: np.ndarray
    weights: np.ndarray
    clear_share: float = 0.75
    segment_chars: int = 256

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return the predicted language and confidence score for each text.

        The score is the language's share of all positive regression outputs, multiplied by the
        fraction of letters in known scripts.
        """
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        return [
            self._decide(text, scores)
            for text, scores in zip(texts, self._shares(texts))
        ]

    def _shares(self, texts: Sequence[str]) -> np.ndarray:
        raw_scores = []
        for chunk in pieces(np.array([len(text) for text in texts])):
            presence = self.spectrum.presence(texts[chunk])
            features = presence.take(self.slots, axis=1).astype(float)
            raw_scores.append(features @ self.weights / _kernel_norms(presence))
        clipped_scores = np.maximum(np.vstack(raw_scores), 1e-12)
        return clipped_scores / clipped_scores.sum(axis=1, keepdims=True)

    def _decide(self, text: str, scores: np.ndarray) -> tuple[str, float]:
        if not (script_shares := compute_script_shares(text)):
            return UNDETERMINED, 0.0
        if scores.max() < self.clear_share and len(text) > self.segment_chars:
            starts = range(0, len(text), self.segment_chars)
            segments = [text[start : start + self.segment_chars] for start in starts]
            letter_counts = [sum(map(str.isalpha, segment)) for segment in segments]
            scores = np.average(self._shares(segments), axis=0, weights=letter_counts)
        scores = scores.round(9)
        script_coverage = sum(script_shares.get(script, 0.0) for script in self.scripts)
        return self.languages[scores.argmax()], round(
            float(scores.max()) * script_coverage, 9
        )


def _encode_landmarks(spectrum: NgramHasher, texts: Sequence[str]) -> list[tuple]:
    """Return the packed presence vector and main scripts for each text.

    Separate UDFs would start two Python workers per task, all of which would stay alive.
    """
    return list(zip(spectrum.packed(texts), detect_main_scripts(texts)))


def _compute_partition_moments(
    landmarks: Broadcast, languages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Accumulate ``K.T @ [K, Y]`` over a partition, for kernel values K and one-hot targets Y."""
    moments = 0.0
    for batch in batches:
        for chunk in pieces(text_sizes(batch["text"])):
            kernel = landmarks.value.kernel(batch["text"][chunk].to_pylist())
            targets = batch["language"][chunk].to_numpy()[:, None] == np.arange(
                languages
            )
            moments = moments + kernel.T @ np.hstack([kernel, targets])
    if np.ndim(moments):
        yield pa.record_batch(
            {"landmark": np.arange(len(moments)), "sums": list(moments)}
        )


def _aggregate_moments(
    sample_df: DataFrame, basis: Landmarks, languages: list[str]
) -> np.ndarray:
    """Sum the results of ``_compute_partition_moments`` on the executors in deterministic order."""
    broadcast_basis = sample_df.sparkSession.sparkContext.broadcast(basis)
    language_index = F.array_position(F.lit(languages), F.col("lang")) - 1
    partitioned_df = sample_df.repartition(
        _TRAINING_TASKS, "rank"
    ).sortWithinPartitions("rank", "lang")
    moments_df = partitioned_df.select(
        "text", language_index.alias("language")
    ).mapInArrow(
        partial(_compute_partition_moments, broadcast_basis, len(languages)),
        "landmark long, sums array<double>",
    )
    elementwise_sum = F.aggregate(
        F.sort_array(F.collect_list("sums")),
        F.array_repeat(F.lit(0.0), len(basis.present) + len(languages)),
        lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b),
    )
    rows = sorted(moments_df.groupBy("landmark").agg(elementwise_sum).collect())
    broadcast_basis.destroy()
    return np.array([sums for _, sums in rows])


def _sample_per_language(labelled_df: DataFrame, rows_per_language: int) -> DataFrame:
    """Sample up to ``rows_per_language`` distinct texts per language, ranked from 1.

    Texts without letters are excluded.
    """
    label_counts = (
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"More than {MAX_LANGUAGES} labels; is this the language column?"
        )
    # Downsample during the scan so only about twice the target row count is shuffled and ranked.
    fractions = F.map_from_arrays(
        F.lit([row["lang"] for row in label_counts]).cast("array<string>"),
        F.lit([2 * rows_per_language / row["count"] for row in label_counts]).cast(
            "array<double>"
        ),
    )
    sampled_df = labelled_df.where(
        F.col("draw") < F.try_element_at(fractions, F.col("lang"))
    )
    valid_df = sampled_df.where(F.col("text").rlike(r"\p{L}"))
    # Deduplicate, since identical rows are sampled together and would waste landmarks.
    deduped_df = valid_df.groupBy("lang", "text").agg(F.min("draw").alias("draw"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    ranked_df = deduped_df.select("lang", "text", rank.alias("rank"))
    return stored(
        ranked_df.where(F.col("rank") <= rows_per_language), "language-sample"
    )


def fit_language_model(
    docs_df: DataFrame,
    spectrum: NgramHasher = NgramHasher(),
    landmarks: int = 256,
    rows_per_language: int = 2000,
    reg_param: float = 1e-3,
    key: str = "doc_id",
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit a classifier for the languages in ``label`` on up to ``rows_per_language`` texts each.

    ``key`` only affects sampling. The ``landmarks`` are split evenly across languages, with at
    least one each. Texts are deduplicated, and rows with a null label or no letters are ignored.
    If no rows remain, the returned model has no languages.
    """
    labelled_df = docs_df.where(column(label).isNotNull()).select(
        column(label).cast("string").alias("lang"),
        sanitize_text(text).alias("text"),
        uniform(column(key), column(text)).alias("draw"),
    )
    sample_df = _sample_per_language(labelled_df, rows_per_language)
    languages = sorted(
        row["lang"] for row in sample_df.where("rank = 1").select("lang").collect()
    )
    if not languages:
        return LanguageModel([], [], spectrum, np.empty(0, int), np.empty((0, 0)))

    encode_udf = make_text_udf(
        docs_df.sparkSession, partial(_encode_landmarks, spectrum), _LANDMARK_SCHEMA
    )
    landmarks_df = sample_df.where(F.col("rank") <= max(1, landmarks // len(languages)))
    packed_rows, main_scripts = zip(
        *(row[0] for row in landmarks_df.select(encode_udf("text")).collect())
    )
    basis = Landmarks(spectrum, sorted(packed_rows))
    scripts = sorted(set().union(*main_scripts))

    moments = _aggregate_moments(sample_df, basis, languages)
    num_landmarks = len(basis.present)
    whitening = basis.whitening()
    gram = whitening.T @ moments[:, :num_landmarks] @ whitening
    coefs = np.linalg.solve(
        gram + reg_param * np.eye(len(gram)), whitening.T @ moments[:, num_landmarks:]
    )
    weights = np.einsum(
        "ls,lc->sc", basis.present, whitening @ coefs / basis.norms, order="C"
    )
    return LanguageModel(languages, scripts, spectrum, basis.slots, weights)


def _prediction_column(docs_df: DataFrame, model: LanguageModel, text: str) -> Column:
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        docs_df.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        _PREDICTION_SCHEMA,
    )
    return predict_udf(sanitize_text(text))


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` (0 to 1) columns.

    Predictions depend only on the row's full text, so duplicate rows get the same result and nulls
    in other columns have no effect. Ties are broken alphabetically. Null texts and texts without
    letters get ``und`` with score 0, as do all texts if the model has no languages. Text in an
    unseen script gets the closest language with score 0. Empty input returns an empty DataFrame.
    """
    return with_struct_fields(docs_df, _prediction_column(docs_df, model, text))


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    Predictions match ``identify_languages``, and ``languages`` defaults to all trained languages.
    The schema and duplicate rows are preserved. Null texts and texts without letters are always
    dropped. If the model has no languages, only those rows are dropped.
    """
    if not model.languages:
        return docs_df.where(sanitize_text(text).rlike(r"\p{L}"))
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    temp_col = unique_column_name(docs_df, "prediction")
    prediction = F.col(temp_col)
    scored_df = docs_df.withColumn(temp_col, _prediction_column(docs_df, model, text))
    is_accepted = prediction["lang_pred"].isin(sorted(allowed_languages)) & (
        prediction["score"] >= min_score
    )
    return scored_df.where(is_accepted).drop(temp_col)
