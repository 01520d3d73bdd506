"""Test that large upsert batches are computed and shuffled only once. All quotes are synthetic."""

import itertools

import pytest
from pyspark.sql import functions as F

from oilwake.operators import broadcasts, partitions
from oilwake.schemas import TableSpec
from oilwake.sinks.keyed_table import KeyedTable, KeyViolation
from tests.builders import day, write_landing_file, values

QUOTES = TableSpec(
    "quotes",
    {"ticker": "string", "date": "date", "close": "double"},
    ("ticker", "date"),
    "date",
)
STORED = [
    ("a", day(1), 1.0),
    ("b", day(1), 1.0),
    ("a", day(40), 1.0),
    ("a", day(70), 1.0),
]
INCOMING = [
    ("a", day(1), None),
    ("c", day(1), 2.0),
    ("a", day(40), 2.0),
    ("a", day(100), 2.0),
]
EXPECTED_ACTIONS = [
    ("a", day(1), None, "replaced"),
    ("a", day(40), 2.0, "replaced"),
    ("a", day(70), 1.0, "kept"),
    ("a", day(100), 2.0, "inserted"),
    ("b", day(1), 1.0, "kept"),
    ("c", day(1), 2.0, "inserted"),
]


@pytest.fixture(autouse=True)
def few_rows_count_as_many(monkeypatch):
    monkeypatch.setattr(partitions, "file_bytes", lambda _, files: len(files) << 24)
    monkeypatch.setattr(partitions, "SORTED_ROWS_PER_TASK", 2)
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_ROWS", 0)


@pytest.fixture
def batch(spark, tmp_path):
    batch_dirs = (tmp_path / f"batch{batch_id}" for batch_id in itertools.count())

    def make_batch(*rows):
        write_landing_file(batch_dir := next(batch_dirs), QUOTES, list(rows))
        return spark.read.schema(QUOTES.ddl).parquet(str(batch_dir / "quotes.parquet"))

    return make_batch


@pytest.fixture
def seeded(spark, tmp_path, batch):
    return lambda *rows: KeyedTable(
        spark, str(tmp_path / "quotes"), QUOTES, batch(*rows)
    )


def test_batch_requiring_a_shuffle_is_computed_once(spark, store, batch):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_computed.add(len(record_batch))
            yield record_batch

    df = batch(*INCOMING).repartition("ticker").mapInArrow(count_rows, QUOTES.ddl)
    assert store.table(QUOTES).upsert(df).rows == rows_computed.value == len(INCOMING)


@pytest.mark.parametrize("copy_seed", [False, True])
def test_upsert_reports_row_actions_without_an_extra_shuffle(
    seeded, batch, capsys, copy_seed
):
    quotes = seeded(*STORED)
    quotes.create(copy_seed)

    result = quotes.upsert(batch(*INCOMING))

    assert (result.rows, result.replaced) == (4, 2)
    assert values(result.with_actions()) == EXPECTED_ACTIONS
    assert (
        values(quotes.read())
        == values(result.after)
        == [row[:3] for row in EXPECTED_ACTIONS]
    )
    result.with_actions().explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "mode, rows, complaint",
    [
        ("upsert", [(None, day(1), 1.0)] * 2, "1 null keys"),
        ("upsert", [("a", None, 1.0)], "1 null keys"),
        ("upsert", [INCOMING[0]] * 2, "1 repeated keys"),
        ("upsert", [INCOMING[1]], "1 repeated keys"),
        ("append", [], "2 keys are already stored"),
    ],
)
def test_large_batch_with_key_violations_is_rejected(
    seeded, batch, mode, rows, complaint
):
    quotes = seeded(*STORED)
    with pytest.raises(KeyViolation, match=complaint):
        quotes.write(batch(*INCOMING, *rows), mode)
    assert values(quotes.read()) == sorted(STORED)


def test_empty_batch_from_large_files_writes_nothing(seeded, batch):
    quotes = seeded(*STORED)
    assert (
        quotes.upsert(batch(*INCOMING).distinct().filter(F.col("close") > 9)).rows == 0
    )
    assert values(quotes.read()) == sorted(STORED)


@pytest.mark.parametrize(
    "others", [[(None, day(1), 3.0), ("b", None, 3.0)], [STORED[1]], [STORED[1]] * 9]
)
def test_upsert_preserves_unmatched_seed_rows_with_null_or_duplicate_keys(
    seeded, batch, others
):
    actions = values(seeded(*STORED, *others).upsert(batch(*INCOMING)).with_actions())
    expected = EXPECTED_ACTIONS + [(*row, "kept") for row in others]
    assert sorted(actions, key=str) == sorted(expected, key=str)


def test_upsert_replaces_all_seed_rows_with_a_matching_duplicate_key(seeded, batch):
    quotes = seeded(*STORED, STORED[0])
    result = quotes.upsert(batch(*INCOMING))
    assert result.replaced == 3 and values(result.with_actions()) == [
        EXPECTED_ACTIONS[0],
        *EXPECTED_ACTIONS,
    ]
    assert values(quotes.read()) == [row[:3] for row in EXPECTED_ACTIONS]
