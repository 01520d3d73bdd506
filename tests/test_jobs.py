"""End-to-end tests of the jobs and the CLI on a synthetic two-stock market."""

import shutil
from pathlib import Path

import pytest

from oilwake import cli, schemas
from oilwake.operators.sentiment import daily_sentiment
from oilwake.sinks.store import Store
from oilwake.sources.landing import Landing
from tests import builders
from tests.builders import (
    WTI,
    day,
    make_price_bar,
    write_landing_file,
    make_response,
    values,
)
from tests.compare import assert_same_rows

DAYS = range(1, 31)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory) -> Path:
    """Create a landing directory with every download type and one failed download.

    Only the energy sector (ticker DRL) tracks the oil price.
    """
    landing_dir = tmp_path_factory.mktemp("landing")
    oil_prices = {n: str(70 + n % 7) for n in DAYS}
    constituents = [
        ["Symbol", "Security", "GICS Sector"],
        ["DRL", "Driller", "Energy"],
        ["BNK"],
    ]
    energy_csv = "Date,Close\n" + "\n".join(
        f"{day(n)},{price}" for n, price in oil_prices.items()
    )
    payloads = [
        builders.make_series_response(1, WTI, oil_prices),
        make_response(
            2,
            "table_html",
            builders.make_html_table('id="constituents"', *constituents),
        ),
        make_response(3, "index_csv", energy_csv, market="US", sector="energy"),
        make_response(
            4,
            "rss",
            builders.feed(("a", "Oil good"), published="29 Jan 2024 09:00 GMT"),
        ),
        make_response(5, "sectioned_html", "Unavailable", status=503),
    ]
    bars = [
        make_price_bar(t, n, 50.0 + n, volume=1e6)
        for t in ("DRL", "BNK", "OUT")
        for n in DAYS
    ]
    index_frame = builders.make_price_frame(
        1, ["^N225"], [("Close", None)], [("2024-01-04", [9.0])]
    )
    tables = [
        (schemas.PAYLOADS, payloads),
        (schemas.PRICE_BARS, bars),
        (schemas.PRICE_FRAMES, [index_frame]),
        (
            schemas.WORKBOOKS,
            [make_response(1, "sector_weights", builders.make_workbook(["Foods", 2]))],
        ),
        (schemas.EVENT_WINDOWS, [("shock", day(1), day(30))]),
        (schemas.SECTOR_MAP, [("US", "Energy", "energy")]),
        (schemas.LEXICON, [("good", 1.0)]),
    ]
    for spec, rows in tables:
        write_landing_file(landing_dir, spec, rows)
    return landing_dir


@pytest.fixture(scope="module")
def finished(spark, landed, tmp_path_factory) -> Path:
    """Run the full daily job and return the directory with its store, report and ranking output."""
    run_dir = tmp_path_factory.mktemp("daily")
    path_args = [f"--{name}={run_dir / name}" for name in ("store", "report", "output")]
    cli.main(["daily", f"--landing={landed}", *path_args])
    return run_dir


def test_reading_individual_landing_files_preserves_partition_columns(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))
    payloads = [make_response(1, "rss", "")]
    df = builders.table(spark, schemas.PAYLOADS, payloads)
    df.write.partitionBy("kind").parquet(landing.path(schemas.PAYLOADS))
    paths = values(landing.files(schemas.PAYLOADS), "path")
    assert values(landing.read_files(schemas.PAYLOADS, paths), "kind") == ["rss"]


def test_load_filters_by_tickers_and_date_range(store, landed):
    filter_args = ["--start=2024-01-05", "--end=2024-01-07", "--tickers", "OUT"]
    path_args = [f"--store={store.root}", f"--landing={landed}"]
    cli.main(["load", "prices", "oil", "index", *path_args, *filter_args])
    prices = values(store.read(schemas.RAW_PRICES), "ticker", "date")
    assert prices == [("OUT", day(5)), ("OUT", day(6))]
    assert values(store.read(schemas.RAW_OIL_PRICES), "date") == [
        day(5),
        day(6),
        day(7),
    ]
    assert store.read(schemas.SECTOR_INDICES).isEmpty()


def test_cli_seeds_loads_compacts_and_queries_a_store(spark, tmp_path, capsys):
    store_arg = f"--store={tmp_path / 'store'}"
    landing_arg = f"--landing={tmp_path}"
    write_landing_file(
        tmp_path / "exports", schemas.RAW_OIL_PRICES, [(day(1), 60.0, 65.0)]
    )
    (tmp_path / "wti.json").write_text(
        builders.make_series_response(1, WTI, {2: "71"})["body"]
    )

    cli.main(["init", store_arg, f"--seed={tmp_path / 'exports'}"])
    cli.main(
        [
            "land",
            landing_arg,
            "series_json",
            str(tmp_path / "wti.json"),
            f"--source={WTI}",
        ]
    )
    cli.main(["load", landing_arg, store_arg, "oil"])
    cli.main(["compact", store_arg, "raw_oil_prices"])
    cli.main(["superseded", store_arg])
    assert capsys.readouterr().out.count("/raw_oil_prices/data/") == 2
    cli.main(["sql", store_arg, "SELECT avg(wti) FROM raw_oil_prices"])

    assert "65.5" in capsys.readouterr().out


def test_cli_prints_pages_and_query_results(landed, finished, capsys):
    store_arg = f"--store={finished / 'store'}"
    cli.main(["page", store_arg, "2024-01-30"])
    assert "<td>Driller</td>" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no scores"):
        cli.main(["page", store_arg, "1999-01-01"])
    cli.main(["query", "constituents_html_table", f"--data={landed}"])
    assert "SP500" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "surges or slumps by 3%," in capsys.readouterr().out


def test_cli_publishes_pages_and_writes_validation_failures(
    spark, tmp_path, landed, finished
):
    store_arg = f"--store={finished / 'store'}"
    failures_path = tmp_path / "failures"
    cli.main(["pages", store_arg, f"--report={tmp_path / 'site'}"])
    cli.main(
        ["validate", store_arg, f"--landing={landed}", f"--failures={failures_path}"]
    )
    assert len(list((tmp_path / "site").glob("*.html"))) == len(DAYS) + 1
    actual = values(
        spark.read.parquet(str(failures_path)), "rule", "ticker", "sector", "date"
    )
    assert actual == [
        ("has_history", "BNK", None, None),
        ("has_oil", None, "Foods", day(900)),
    ]


def test_streaming_then_refresh_matches_daily_run(spark, store, landed, finished):
    path_args = [f"--store={store.root}", f"--landing={landed}"]
    cli.main(["stream", "prices", *path_args])
    cli.main(["stream", "news", *path_args])
    cli.main(["refresh", f"--store={store.root}"])
    for spec in (schemas.INDICATORS, schemas.SCORES):
        in_universe_df = store.read(spec).filter("ticker != 'OUT'")
        assert_same_rows(
            in_universe_df, Store(spark, str(finished / "store")).read(spec)
        )
