from random import Random
from string import ascii_lowercase

import pytest

import corpus_pipeline
from oilwake.llm.corpus import staged
from oilwake.llm.queries import read_table
from tests.llm.builders import (
    collect_by_id,
    make_documents,
    replace_words,
    generate_text,
    sample,
)

BANNER = "first line of a banner\nsecond line\nthird line"
TEXTS = [
    f"{BANNER}\n{generate_text(100, 0)}",
    f"{generate_text(100, 1)}\n{BANNER}",
    "1234 !!",
    BANNER,
    generate_text(300, 4),
    replace_words(generate_text(300, 4), 2, 5),
    f"{generate_text(50, 6)} {generate_text(12, 99)}",
    generate_text(2000, 7),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("corpus")
    df = make_documents(
        spark, TEXTS, lang=["en"] * len(TEXTS), n_chars=list(map(len, TEXTS))
    )
    df.write.parquet(str(input_dir / "documents.parquet"))
    benchmark_df = spark.createDataFrame(
        [(1, generate_text(30, 99))], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(input_dir / "benchmark.parquet"))
    return str(input_dir)


def test_each_stage_drops_only_expected_documents(spark, folder):
    df = read_table(spark, folder, "documents")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = collect_by_id(df)
        df = staged(stage(spark, df, folder), name)
        dropped_ids[name] = before.keys() - collect_by_id(df).keys()
    assert list(dropped_ids.values()) == [{2}, {3}, {5}, {6}]
    output_docs = collect_by_id(df)
    assert (output_docs[0]["text"], output_docs[1]["text"]) == (
        TEXTS[0],
        generate_text(100, 1),
    )
    assert all(row["n_chars"] == len(row["text"]) for row in output_docs.values())


def test_drops_unknown_languages_and_noise_but_keeps_short_clean_texts(spark, data_dir):
    # The random words and sentences are synthetic test data.
    rng = Random(0)
    noise = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9))) for _ in range(1000)
    ]
    unlabelled = [
        "Avec.",
        "A.",
        "Il tempo nel nord era più freddo di quanto pensassero, e le strade erano chiuse.",
        "Cuaca di utara lebih dingin daripada yang mereka kira, dan semua jalan ditutup.",
        " ".join(noise[:200]),
        " ".join(noise),
    ]
    texts = [*unlabelled, *sample(data_dir).values()]
    languages = [None] * len(unlabelled) + list(sample(data_dir, name="lang").values())
    df = make_documents(spark, texts, lang=languages)
    output_docs = collect_by_id(
        corpus_pipeline.keep_identified_languages(spark, df, data_dir)
    )
    assert output_docs.keys() & range(len(unlabelled)) == {0, 1}
    assert len(output_docs) >= 0.95 * len(texts)


def test_pipeline_packs_filtered_documents(spark, folder):
    chunks = corpus_pipeline.run(spark, folder).collect()
    assert {chunk.doc_id for chunk in chunks} == {0, 1, 4, 7}
    assert max(chunk.offset + chunk.length for chunk in chunks) == 2048
