"""Input datasets shared across queries."""

from pyspark.sql import DataFrame

from oilwake.operators.news import deduplicate_headlines
from oilwake.operators.oil_alignment import align_oil_sector, sector_pairs
from oilwake.operators.oil_sensitivity import sector_sensitivity, sensitive_stocks
from oilwake.operators.sentiment import daily_sentiment, news_events
from oilwake.operators.signals import with_final_score, with_technical_score
from oilwake.schemas import (
    EVENT_WINDOWS,
    HEADLINES,
    LEXICON,
    PAYLOADS,
    PRICE_BARS,
    RAW_OIL_PRICES,
    SECTOR_INDICES,
    SECTOR_MAP,
    UNIVERSE,
    WORKBOOKS,
)
from oilwake.sinks.store import Store
from oilwake.sources.constituents import parse_constituents
from oilwake.sources.landing import Landing
from oilwake.sources.price_bars import ingest_prices
from oilwake.sources.responses import ParseResult
from oilwake.workspace import new_scratch_path


class Inputs(Landing):
    """Reader for a data directory, with common transformations of its tables."""

    def working_store(self) -> Store:
        """Create a scratch store seeded from the data directory's stored tables."""
        return Store(self.spark, new_scratch_path(self.spark, "store"), seed=self)

    def constituents(self) -> ParseResult:
        return parse_constituents(self.read(PAYLOADS), self.read(WORKBOOKS))

    def bars(self) -> DataFrame:
        return ingest_prices(self.read(PRICE_BARS))

    def technical_scores(self) -> DataFrame:
        return with_technical_score(self.bars())

    def final_scores(self) -> DataFrame:
        return with_final_score(self.technical_scores(), self.daily_sentiment())

    def stories(self) -> DataFrame:
        return deduplicate_headlines(self.read(HEADLINES))

    def daily_sentiment(self) -> DataFrame:
        return daily_sentiment(news_events(self.stories(), self.read(LEXICON)))

    def aligned_sectors(self) -> DataFrame:
        return align_oil_sector(self.read(SECTOR_INDICES), self.read(RAW_OIL_PRICES))

    def sector_pairs(self) -> DataFrame:
        return sector_pairs(self.read(SECTOR_INDICES), self.read(RAW_OIL_PRICES))

    def sector_sensitivity(self) -> DataFrame:
        return sector_sensitivity(
            *map(self.read, (SECTOR_INDICES, RAW_OIL_PRICES, EVENT_WINDOWS))
        )

    def sensitive_stocks(self) -> DataFrame:
        sensitivity = self.sector_sensitivity()
        return sensitive_stocks(self.read(UNIVERSE), sensitivity, self.read(SECTOR_MAP))
