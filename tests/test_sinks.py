"""Tests for keyed tables, the table store and HTML reports."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from oilwake.filesystem import Folder
from oilwake.operators import broadcasts
from oilwake.schemas import STORE_TABLES, UNIVERSE, TableSpec
from oilwake.sinks import versions
from oilwake.sinks.html_report import HtmlReport, report_pages
from oilwake.sinks.keyed_table import KeyViolation
from oilwake.sinks.store import Store
from oilwake.sinks.versions import ConcurrentWriteError, Draft, latest_version
from oilwake.sources.landing import Landing
from tests.builders import day, write_landing_file, table, values

QUOTES = TableSpec(
    "quotes",
    {"ticker": "string", "date": "date", "close": "double"},
    ("ticker", "date"),
    "date",
)
STORED = [("a", day(1), 1.0), ("b", day(1), 2.0)]


@pytest.fixture
def batch(spark):
    return lambda *rows: table(spark, QUOTES, list(rows))


@pytest.fixture
def quotes(store, batch):
    quotes_table = store.table(QUOTES)
    quotes_table.upsert(batch(*STORED))
    return quotes_table


def snapshot_files(folder: str | Path) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@pytest.mark.parametrize("limit", [0, broadcasts.MAX_BROADCAST_ROWS])
def test_upsert_replaces_matched_rows_and_preserves_unmatched_rows(
    quotes, batch, monkeypatch, limit
):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_ROWS", limit)
    before = quotes.read()
    incoming = batch(("b", day(1), None), ("c", day(1), 3.0))

    result = quotes.upsert(incoming.select("close", F.lit("extra"), "date", "ticker"))

    assert (result.rows, result.replaced) == (2, 1)
    assert values(result.with_actions(), "ticker", "close", "action") == [
        ("a", 1.0, "kept"),
        ("b", None, "replaced"),
        ("c", 3.0, "inserted"),
    ]
    assert quotes.upsert(incoming).replaced == 2
    assert quotes.upsert(quotes.read()).kept.isEmpty()
    assert values(quotes.read(), "ticker", "close") == [
        ("a", 1.0),
        ("b", None),
        ("c", 3.0),
    ]
    assert values(before) == STORED


@pytest.mark.parametrize(
    "mode, rows, complaint",
    [
        ("upsert", [(None, day(2), 1.0)], "1 null keys"),
        ("upsert", [("a", None, 1.0)], "1 null keys"),
        ("upsert", [("d", day(2), 1.0)] * 2, "1 repeated keys"),
        ("append", [("d", day(2), 1.0), ("d", day(2), 2.0)], "1 repeated keys"),
        ("append", [STORED[0]], "1 keys are already stored"),
    ],
)
def test_key_violation_leaves_store_unchanged(
    store, quotes, batch, mode, rows, complaint
):
    before = snapshot_files(store.root)
    with pytest.raises(KeyViolation, match=complaint):
        quotes.write(batch(("sound", day(3), 1.0), *rows), mode)
    assert snapshot_files(store.root) == before


def test_empty_failed_and_invalid_mode_writes_leave_store_unchanged(
    store, quotes, batch
):
    before = snapshot_files(store.root)
    assert quotes.upsert(batch()).rows == quotes.append(batch()).rows == 0
    with pytest.raises(PySparkException, match="lost the disk"):
        quotes.upsert(quotes.read().withColumn("close", F.raise_error("lost the disk")))
    with pytest.raises(ValueError, match="Unknown write mode"):
        quotes.write(batch(*STORED), "overwrite")
    assert snapshot_files(store.root) == before


def test_upsert_rewrites_only_files_with_matched_keys(quotes, batch):
    initial_files = set(quotes.read().inputFiles())
    quotes.append(batch(("a", day(100), 1.0)))
    assert not quotes.superseded_folders()
    quotes.upsert(batch(("a", day(100), 5.0)))
    assert initial_files < set(quotes.read().inputFiles())
    assert values(quotes.read()) == [STORED[0], ("a", day(100), 5.0), STORED[1]]


def test_single_day_upsert_reads_only_its_month_partition(store, quotes, batch):
    quotes.append(
        batch(("a", day(40), 1.0), ("b", day(40), 2.0), ("a", day(-9000), 1.0))
    )
    other_partition_files = [
        f for f in Path(store.root).rglob("part-*") if "2024-02" not in f.parent.name
    ]
    assert {file.parent.name for file in other_partition_files} == {
        "cluster=1990s",
        "cluster=2024-01",
    }
    for file in other_partition_files:
        file.write_bytes(b"made unreadable for the test")

    incoming = batch(("a", day(40), 5.0))
    assert quotes.upsert(incoming).replaced == 1

    assert values(quotes.read_near(incoming), "close") == [2.0, 5.0]


@pytest.mark.parametrize("limit", [0, broadcasts.MAX_BROADCAST_ROWS])
def test_partition_layout_is_independent_of_batch_size(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_ROWS", limit)
    write_landing_file(
        tmp_path, QUOTES, [(ticker, day(n), 1.0) for ticker in "ab" for n in (1, 40)]
    )
    quotes = Store(spark, str(tmp_path / "store"), Landing(spark, str(tmp_path))).table(
        QUOTES
    )
    quotes.upsert(table(spark, QUOTES, [("a", day(1), 2.0)]))
    row_partitions = quotes.read().select(
        "date", F.regexp_extract(F.input_file_name(), "=(.*)/", 1)
    )
    assert (
        values(row_partitions) == [(day(1), "2024-01")] * 2 + [(day(40), "2024-02")] * 2
    )


def test_vacuum_deletes_superseded_files_from_current_run_only(
    store, quotes, batch, monkeypatch
):
    for _ in range(2):
        quotes.upsert(batch(*STORED))
    quotes.vacuum()
    (remaining_file,) = Path(store.root).rglob("part-*")

    monkeypatch.setattr(versions, "_RUN", "a_later_run")
    quotes.upsert(batch(*STORED))
    quotes.vacuum()

    assert (
        quotes.superseded_folders() == [str(remaining_file.parent)]
        and remaining_file.exists()
    )
    assert values(quotes.read()) == STORED


def test_delete_and_compact_preserve_remaining_rows(store, quotes, batch):
    quotes.append(batch(("c", day(2), 3.0)))
    quotes.delete(batch(("a", day(1)), ("never stored", day(1))))
    store.written_tables()["quotes"].compact()
    assert values(store.sql("SELECT ticker FROM quotes")) == ["b", "c"]
    assert len(quotes.read().inputFiles()) == 1
    assert len(quotes.superseded_folders()) == 3


def test_second_concurrent_commit_is_rejected(spark, tmp_path, batch):
    folder = Folder(spark, str(tmp_path))
    with Draft(folder, {}) as slow_writer:
        staged_parts = slow_writer.save(batch(*STORED).write.partitionBy("ticker"))
        with Draft(folder, {}) as fast_writer:
            fast_writer.publish([])
        with pytest.raises(ConcurrentWriteError):
            slow_writer.publish(staged_parts)
    assert latest_version(folder).parts == ()
    assert folder.names("data") == []


def test_store_seeds_from_exports_without_modifying_them(spark, tmp_path):
    write_landing_file(tmp_path / "exports", UNIVERSE, [("AAA", "US"), ("BBB", "US")])
    exports_before = snapshot_files(tmp_path / "exports")
    root = str(tmp_path / "store")
    seeded_store = Store(spark, root, seed=Landing(spark, str(tmp_path / "exports")))

    seeded_store.create_tables()
    seeded_store.table(UNIVERSE).upsert(table(spark, UNIVERSE, [("BBB", "JP")]))
    store = Store(spark, root)
    store.create_tables()

    result = store.sql(
        "SELECT ticker, market FROM universe ANTI JOIN scores USING (ticker)"
    )
    assert values(result) == [("AAA", "US"), ("BBB", "JP")]
    assert snapshot_files(tmp_path / "exports") == exports_before
    schemas = {
        name: dict(keyed_table.read().dtypes)
        for name, keyed_table in store.written_tables().items()
    }
    assert schemas == {spec.name: spec.columns for spec in STORE_TABLES}


def test_seed_export_with_duplicate_keys_is_rejected(spark, tmp_path):
    write_landing_file(tmp_path / "exports", UNIVERSE, [("AAA", "US"), ("AAA", "JP")])
    store = Store(
        spark, str(tmp_path / "store"), seed=Landing(spark, str(tmp_path / "exports"))
    )
    with pytest.raises(KeyViolation, match="1 repeated keys"):
        store.create_tables(copy_seeds=True)
    assert not store.written_tables()


def test_report_overwrites_previous_pages_and_round_trips(spark, tmp_path):
    def make_scores(*days: int):
        rows = [
            (t, m, day(n), 0.25, "HOLD")
            for n in days
            for t, m in [("A", "US"), ("1.T", "JP")]
        ]
        schema = (
            "ticker string, market string, date date, final_score double, signal string"
        )
        return table(spark, schema, rows)

    name = ' </td>&amp; "日本"\r\n'
    report = HtmlReport(spark, str(tmp_path))
    universe = table(spark, UNIVERSE, [("A", "US", name)])

    report.write(make_scores(1, 2), universe)
    report.write(make_scores(2, 3), universe)

    assert values(
        report.read(), "page_position", "page", "row_position", "ticker", "name"
    ) == [
        (page_position, f"{day(n)}.html", *row)
        for page_position, n in [(1, 3), (2, 2)]
        for row in [(1, "1.T", ""), (2, "A", name)]
    ]
    report.write(make_scores(), universe)
    assert [page.name for page in tmp_path.glob("*.html")] == ["index.html"]


def test_report_page_lists_top_stocks_in_order_and_escapes_names(spark):
    scores = table(
        spark,
        "ticker string, market string, date date, final_score double, signal string",
        [(f"T{n}", "US", day(1), n / 100, "HOLD") for n in range(12)],
    )
    universe = table(spark, UNIVERSE, [("T11", "US", "<Tin & 100%s>")])
    (page,) = values(report_pages(scores, universe), "page")
    assert (
        "<td>1</td><td>T11</td><td>&lt;Tin &amp; 100%s&gt;</td><td></td><td>0.110</td>"
        in page
    )
    assert page.index("<td>T3</td>") < page.index("<td>10</td><td>T2</td>")
    assert "<td>T1</td>" not in page
