import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from oilwake.llm import queries
from oilwake.llm.language_id import (
    LetterEmbeddings,
    fit_language_model,
    fit_score_floors,
    identify_languages,
    keep_known_languages,
)
from tests.llm.builders import (
    collect_by_id,
    collect_column_by_id,
    make_documents,
    generate_text,
    sample,
)

ENGLISH = "The weather in the north was colder than they had thought, and the roads were closed. "
GERMAN = "Das Wetter im Norden war kälter, als sie dachten, und die Straßen waren nicht frei. "
RUSSIAN = "Погода на севере была холоднее, чем они думали, и дороги были закрыты. "


@pytest.fixture(scope="module")
def model(spark):
    texts = [ENGLISH, GERMAN, RUSSIAN, "123", None, "x"]
    languages = ["en", "de", "ru", "aa", "bb", None]
    return fit_language_model(make_documents(spark, texts, lang=languages))


def test_profile_is_normalised_sum_of_trigram_vectors():
    embeddings = LetterEmbeddings(dimensions=256)

    def embed(letter: str, shift: int) -> np.ndarray:
        return np.roll(
            1 - 2.0 * np.unpackbits(embeddings._letter_bits(letter)), 8 * shift
        )

    normalised = " abab é ab "
    trigrams = zip(normalised, normalised[1:], normalised[2:])
    expected = sum(embed(a, 2) * embed(b, 1) * embed(c, 0) for a, b, c in trigrams)
    (profiles,) = embeddings.profiles(["other", "Abab, É 12 ab!", "..."])
    assert profiles[1] == pytest.approx(expected / np.linalg.norm(expected))
    assert not profiles[2].any()


def test_held_out_accuracy(spark, data_dir):
    labels = sample(data_dir, name="lang")
    actual = collect_by_id(queries.language_id(spark, data_dir))
    held_out = {n for n in labels if zlib.crc32(str(n).encode()) % 4 == 2}
    assert (
        actual.keys() == labels.keys()
        and {n for n in actual if actual[n]["held_out"]} == held_out
    )
    assert np.mean([actual[n]["lang_pred"] == labels[n] for n in held_out]) >= 0.98
    assert all(0 <= row["score"] <= 1 for row in actual.values())


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    relabelled = F.when(held_out, "leak").otherwise(F.col("lang"))
    df = queries.read_table(spark, data_dir, "documents").withColumn("lang", relabelled)
    df.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    actual, expected = (
        collect_by_id(queries.language_id(spark, str(path)))
        for path in (tmp_path, data_dir)
    )
    assert actual == expected


def test_score_floors_use_all_distinct_labelled_texts(spark):
    texts = [f"{generate_text(3, n)} {ENGLISH}" for n in range(2500)]
    df = make_documents(spark, texts + texts[:1] * 500, lang=["en"] * 3000)
    model = fit_language_model(df)
    letter_ends = (
        [n + 1 for n, char in enumerate(text) if char.isalpha()] for text in texts
    )
    scores = model.predict(
        [text[: ends[63]] for text, ends in zip(texts, letter_ends)]
    )[1]
    floor_at_64_letters = fit_score_floors(df, model)[0, 4]
    assert floor_at_64_letters == pytest.approx(
        0.75 * np.percentile(scores, 5), abs=1e-6
    )


def test_prototype_uses_all_distinct_labelled_texts_without_sample_limit(spark):
    texts = [generate_text(5, n) for n in range(2500)]
    df = make_documents(spark, texts + texts[:1] * 500, lang=["en"] * 3000)
    total = np.vstack(list(LetterEmbeddings().profiles(texts))).sum(axis=0)
    (prototype,) = fit_language_model(df, per_language=None).prototypes
    assert prototype == pytest.approx(total / np.linalg.norm(total), abs=1e-9)


def test_prediction_uses_full_text_of_very_long_document(spark, model):
    texts = [GERMAN * 8000 + ENGLISH * 20_000, "дороги на севере", None, "", "12 :-)"]
    result_df = identify_languages(make_documents(spark, texts), model)
    assert model.languages == ("de", "en", "ru")
    assert collect_column_by_id(result_df, "lang_pred") == dict(
        enumerate(["en", "ru", "und", "und", "und"])
    )


def test_rejects_only_texts_matching_no_known_language(spark, model):
    df = make_documents(
        spark, ["the roads", "die", "Ο καιρός στον βορρά ήταν πιο κρύος", None, "42"]
    )
    assert set(collect_by_id(keep_known_languages(df, model))) == {0, 1}
    empty_model = fit_language_model(df.withColumn("lang", F.lit(None).cast("string")))
    assert set(collect_by_id(keep_known_languages(df, empty_model))) == {0, 1, 2}
    assert set(
        collect_column_by_id(identify_languages(df, empty_model), "lang_pred").values()
    ) == {"und"}
