"""Language identification with hyperdimensional computing (Joshi, Halseth and Kanerva, 2016).

Each letter is embedded as a random vector of +1 and -1. A trigram vector is the element-wise
product of its letter vectors, each rotated by position, and a text's profile is the normalized sum
of its trigram vectors. A language's prototype is the normalized sum of its training profiles. Each
text is assigned the language whose prototype has the highest cosine similarity to its profile.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oilwake.llm.arrays import (
    iter_string_batches,
    sizes_to_bounds,
    segment_ids,
    slice_by_size,
    rebatch_by_text_size,
)
from oilwake.operators.ranking import top_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 4096
MIN_SCORE = 0.05

# Approximate number of characters encoded per block. Longer texts are split across blocks.
_BLOCK_CHARACTERS = 1 << 19
# Fixed overhead added to each text's length, to bound the number of rows per block.
_ROW_CHARACTERS = 1024
_TRIGRAMS_PER_PRODUCT = 1024
_TASKS_PER_LANGUAGE = 16
# Profiles are summed in fixed point at this resolution, so prototypes do not depend on row order.
_PROFILE_UNIT = 2.0**-40
# Scores increase with text length, so a score floor is fitted at each of these letter counts.
_FLOOR_LETTERS = (1, 4, 16, 32, 64, 128, 256, 1024)
# Each floor is a fraction of a low percentile of training scores, which is robust to label noise.
_FLOOR_PERCENTILE = 5
_FLOOR_RATIO = 0.75


@dataclass(frozen=True)
class LetterEmbeddings:
    """Random letter vectors, derived from a hash to support any script without a lookup table."""

    dimensions: int = 2048
    seed: int = 0

    def __post_init__(self):
        if self.dimensions < 64 or self.dimensions % 8:
            raise ValueError("dimensions must be a multiple of 8 and at least 64")

    def profiles(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Yield blocks of L2-normalized profiles, one row per text (zeros if it has no letters)."""
        for rows in slice_by_size(
            [len(t) + _ROW_CHARACTERS for t in texts], _BLOCK_CHARACTERS
        ):
            *leading, last = texts[rows]
            sums = self._bundle([*leading, last[:_BLOCK_CHARACTERS]])
            for start in range(_BLOCK_CHARACTERS, len(last), _BLOCK_CHARACTERS):
                sums[-1:] += self._bundle([last[start : start + _BLOCK_CHARACTERS]])
            yield _l2_normalize(sums)

    def _bundle(self, texts: list[str]) -> np.ndarray:
        """Return the count-weighted sum of trigram vectors for each text."""
        alphabet, trigrams, text_ids, trigram_ids = _extract_trigrams(texts)
        letter_bits = np.array([self._letter_bits(letter) for letter in alphabet])
        first, second, third = (
            np.roll(letter_bits, shift, axis=1) for shift in (2, 1, 0)
        )
        sums = np.zeros((len(texts), self.dimensions))
        for start in range(0, len(trigrams), _TRIGRAMS_PER_PRODUCT):
            chunk = trigrams[start : start + _TRIGRAMS_PER_PRODUCT]
            # A set bit encodes -1, so element-wise multiplication reduces to XOR.
            bits = np.unpackbits(
                first[chunk[:, 0]] ^ second[chunk[:, 1]] ^ third[chunk[:, 2]], axis=1
            )
            in_chunk = (trigram_ids >= start) & (trigram_ids < start + len(chunk))
            flat_idx = text_ids[in_chunk] * len(chunk) + trigram_ids[in_chunk] - start
            counts = np.bincount(flat_idx, minlength=len(texts) * len(chunk)).reshape(
                len(texts), -1
            )
            negative_counts = counts.astype(np.float32) @ bits.astype(np.float32)
            sums += counts.sum(axis=1, keepdims=True) - 2 * negative_counts
        return sums

    def _letter_bits(self, letter: str) -> np.ndarray:
        hasher = hashlib.shake_256(f"{self.seed}:{letter}".encode())
        return np.frombuffer(hasher.digest(self.dimensions // 8), np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one L2-normalized prototype per language, in alphabetical order."""

    space: LetterEmbeddings
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and cosine score in [0, 1], breaking ties alphabetically."""
        if not self.languages or not texts:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        scores = np.vstack(
            [block @ self.prototypes.T for block in self.space.profiles(texts)]
        )
        has_letter = [any(map(str.isalpha, text)) for text in texts]
        predicted = np.array(self.languages)[scores.argmax(axis=1)]
        return np.where(has_letter, predicted, UNDETERMINED), scores.max(axis=1).clip(
            0, 1
        ).round(6)


def fit_language_model(
    examples: DataFrame,
    per_language: int | None = 2000,
    embeddings: LetterEmbeddings = LetterEmbeddings(),
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, with up to ``per_language`` distinct texts per label.

    Texts are sampled by hash; pass None to use all of them. Each text has equal weight regardless
    of length. Rows with a null language or no letters are ignored. If no usable rows remain, the
    model has no languages.
    """
    labelled = _select_labelled_examples(examples)
    if not (text_counts := _count_texts_by_language(labelled)):
        return LanguageModel(embeddings, (), np.empty((0, embeddings.dimensions)))
    texts = (
        labelled.distinct()
        if per_language is None
        else _sample_per_language(labelled, text_counts, per_language)
    )

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                chunks = iter_string_batches(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                blocks = (
                    block for chunk in chunks for block in embeddings.profiles(chunk)
                )
                total = sum(
                    np.rint(b / _PROFILE_UNIT).astype(np.int64).sum(axis=0)
                    for b in blocks
                )
                yield pa.record_batch({"lang": [lang.as_py()], "total": [total]})

    totals = (
        texts.mapInArrow(sum_profiles, "lang string, total array<long>")
        .select("lang", F.posexplode("total").alias("axis", "part"))
        .groupBy("lang", "axis")
        .agg(F.sum(F.col("part").cast("decimal(38, 0)")).cast("double").alias("total"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("axis", "total")))["total"])
    )
    totals_by_lang = {
        lang: total for lang, total in sorted(totals.collect()) if any(total)
    }
    prototypes = np.reshape(list(totals_by_lang.values()), (-1, embeddings.dimensions))
    return LanguageModel(embeddings, tuple(totals_by_lang), _l2_normalize(prototypes))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, computed from the full ``text`` only, without a shuffle.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Rows are scored independently, including duplicates. Existing ``lang_pred`` and
    ``score`` columns are overwritten and other columns pass through. Empty input gives an empty
    result.
    """
    prediction = _predict_language(model)
    return documents.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def fit_score_floors(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    """Fit minimum scores, with one row per language in ``model`` and one column per text length.

    Floors are derived from the scores of equal-length prefixes of all distinct labelled texts. A
    floor at or below the embedding noise level is set to 0, since a word or two is not enough
    evidence to reject a text. A length with too few examples inherits the previous length's floor,
    and a language with too few examples defaults to ``MIN_SCORE``.
    """
    floors = np.full((len(model.languages), len(_FLOOR_LETTERS)), MIN_SCORE)

    def score_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            prefixes = [_text_prefixes(text) for text in batch["text"].to_pylist()]
            # Deduplicate and sort by length: short prefixes repeat and have few distinct trigrams.
            unique_prefixes = sorted(
                {prefix for row in prefixes for prefix in row}, key=len
            )
            score_by_prefix = dict(
                zip(unique_prefixes, model.predict(unique_prefixes)[1].tolist())
            )
            scores = [[score_by_prefix[prefix] for prefix in row] for row in prefixes]
            yield batch.drop_columns("text").append_column(
                "scores", pa.array(scores, pa.list_(pa.float64()))
            )

    # Scores have six decimals, which bounds the exact percentile's memory use for any corpus size.
    percentiles = (
        _select_labelled_examples(examples)
        .withColumn("digest", F.xxhash64("text"))
        .mapInArrow(score_prefixes, "lang string, digest long, scores array<double>")
        .select("lang", "digest", F.posexplode("scores").alias("step", "score"))
        .groupBy("lang", "step", "digest")
        .agg(F.min("score").alias("score"))
        .groupBy("lang", "step", "score")
        .count()
        .groupBy("lang", "step")
        .agg(
            F.percentile("score", _FLOOR_PERCENTILE / 100, F.col("count")),
            F.sum("count").alias("examples"),
        )
        .filter(F.col("examples") * _FLOOR_PERCENTILE >= 100)
    )
    noise_level = 2 / np.sqrt(model.space.dimensions)
    for lang, length_idx, percentile, _ in sorted(percentiles.collect()):
        if lang in model.languages:
            floor = _FLOOR_RATIO * percentile
            floors[model.languages.index(lang), length_idx:] = (
                floor if floor > noise_level else 0
            )
    return floors


def keep_known_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float | np.ndarray = MIN_SCORE,
) -> DataFrame:
    """Filter to rows that are not predicted as ``und`` and score at least ``min_score``.

    Unrelated vectors have a cosine similarity of about ``1 / sqrt(dimensions)``, so the default
    rejects only unseen scripts. Pass the result of ``fit_score_floors`` to also reject unknown
    languages and random letters in a known script. If the model has no languages, only texts
    without letters are dropped.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    shape = len(model.languages), len(_FLOOR_LETTERS)
    floors = dict(zip(model.languages, np.broadcast_to(min_score, shape)))

    def interpolate_floor(text: str, language: str) -> float:
        letters = list(islice(filter(str.isalpha, text), _FLOOR_LETTERS[-1]))
        return np.interp(len(letters), _FLOOR_LETTERS, floors[language])

    def is_known_language(texts: pa.Array) -> pa.Array:
        mask = [
            bool(
                language != UNDETERMINED and score >= interpolate_floor(text, language)
            )
            for batch in iter_string_batches(texts)
            for text, language, score in zip(batch, *model.predict(batch))
        ]
        return pa.array(mask, pa.bool_())

    return documents.filter(
        F.arrow_udf(is_known_language, "boolean")(F.make_valid_utf8("text"))
    )


def _select_labelled_examples(examples: DataFrame) -> DataFrame:
    return examples.select("lang", F.make_valid_utf8("text").alias("text")).dropna()


def _count_texts_by_language(labelled: DataFrame) -> list[tuple[str, int]]:
    """Return the approximate number of distinct texts for each language."""
    distinct_count = F.approx_count_distinct(F.xxhash64("text"))
    text_counts = labelled.groupBy("lang").agg(distinct_count).take(MAX_LANGUAGES + 1)
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    return text_counts


def _sample_per_language(
    labelled: DataFrame, text_counts: list[tuple[str, int]], per_language: int
) -> DataFrame:
    """Sample at most ``per_language`` distinct texts for each ``lang``."""
    text_hash = F.xxhash64("text")
    text_count = F.create_map(
        *(F.lit(item) for entry in text_counts for item in entry)
    )[F.col("lang")]
    downsampled = labelled.filter(
        F.pmod(text_hash, text_count) < 2 * per_language
    ).distinct()
    n_salts = min(_TASKS_PER_LANGUAGE, per_language)
    salted = downsampled.withColumn("salt", F.pmod(F.hash("text"), F.lit(n_salts)))
    return top_per_group(salted, ["lang", "salt"], [text_hash], per_language // n_salts)


def _text_prefixes(text: str) -> list[str]:
    """Return a prefix for each letter count in ``_FLOOR_LETTERS`` that the text reaches."""
    ends = list(
        islice((i + 1 for i, c in enumerate(text) if c.isalpha()), _FLOOR_LETTERS[-1])
    )
    return [
        text[: ends[n_letters - 1]]
        for n_letters in _FLOOR_LETTERS
        if n_letters <= len(ends)
    ]


def _predict_language(model: LanguageModel) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        predictions = [
            pair
            for batch in iter_string_batches(texts)
            for pair in zip(*model.predict(batch))
        ]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    return F.arrow_udf(predict_batch, "lang_pred string, score double")(
        F.make_valid_utf8("text")
    )


def _extract_trigrams(
    texts: list[str],
) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet, the distinct trigrams, and each occurrence's text and trigram indices.

    Letters are lower-cased, each text is padded with a space at both ends, and each run of
    non-letters is collapsed to a single space.
    """
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
    )
    text_ids = segment_ids(sizes_to_bounds([len(text) + 2 for text in texts]))
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    normalized = [
        c.lower() if c.isalpha() else " " for c in map(chr, unique_code_points.tolist())
    ]
    symbol_lookup = np.zeros(unique_code_points[-1] + 1, np.int64)
    alphabet, symbol_lookup[unique_code_points] = np.unique_inverse(normalized)
    symbols = symbol_lookup[code_points]

    keep_mask = symbols != 0
    keep_mask[1:] |= keep_mask[:-1] | (text_ids[1:] != text_ids[:-1])
    keep_mask[0] = True
    symbols = symbols[keep_mask]
    text_ids = text_ids[keep_mask]
    n_symbols = len(alphabet)
    same_text = text_ids[:-2] == text_ids[2:]
    codes = (symbols[:-2] * n_symbols + symbols[1:-1]) * n_symbols + symbols[2:]
    encoded = pc.dictionary_encode(codes[same_text])
    trigrams = np.stack(
        np.unravel_index(encoded.dictionary.to_numpy(), (n_symbols,) * 3), axis=1
    )
    return (
        alphabet.tolist(),
        trigrams,
        text_ids[2:][same_text],
        encoded.indices.to_numpy(),
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
