"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "ONE",
    "12 34 !!",
    "é́ İß 日本語 \U0001f600",
    "a\0b",
    None,
]


def words(count: int, seed: int) -> list[str]:
    """Generate random words from a vocabulary large enough to avoid accidental phrase overlap."""
    rng = Random(seed)
    return [f"w{rng.getrandbits(rng.choice([20, 30, 70])):x}" for _ in range(count)]


def generate_text(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def replace_words(text: str, count: int, seed: int) -> str:
    """Return ``text`` with ``count`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index, word in zip(
        Random(seed).sample(range(len(tokens)), count), words(count, -seed)
    ):
        tokens[index] = f"x{word}"
    return " ".join(tokens)


def make_documents(spark, texts, ids=None, **columns):
    """Build a DataFrame of ``doc_id`` (numbered from 0 by default), ``text`` and extra columns."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **columns})
    return spark.createDataFrame(table).repartition(3)


def collect_by_id(df, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def collect_column_by_id(df, name: str) -> dict:
    return {doc_id: row[name] for doc_id, row in collect_by_id(df).items()}


def sample(data_dir: str, table: str = "documents", name: str = "text") -> dict:
    """Read one column of a sample table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[name].to_pylist()))
