"""Identifiers and start dates for the supported markets, constituent lists and series."""

from datetime import date

# Market codes and the Tokyo Stock Exchange ticker suffix.
JP = "JP"
US = "US"
TOKYO_SUFFIX = ".T"

# Constituent lists. A stock in multiple lists is assigned to the first in LIST_PRIORITY.
NIKKEI_225 = "Nikkei225"
TOPIX_500 = "TOPIX500"
SP_500 = "SP500"
LIST_PRIORITY = (NIKKEI_225, TOPIX_500, SP_500)

# Spot price series id for each column of the oil table.
OIL_SERIES = {"wti": "DCOILWTICO", "brent": "DCOILBRENTEU"}

# Download symbol for the headline index, and the provider tags for its closing prices and for
# the sector weight snapshots in the sector index table.
HEADLINE_INDEX_SYMBOL = "^N225"
HEADLINE_INDEX_SOURCE = "yfinance"
SECTOR_WEIGHTS_SOURCE = "JPX"

# Earliest dates to load for stocks, and for oil and index series.
STOCK_HISTORY_START = date(1990, 1, 1)
SERIES_HISTORY_START = date(1970, 1, 1)

# Keywords that flag a headline as relevant to oil.
WATCHED_KEYWORDS = ("iran", "hormuz", "sanctions", "oil", "opec", "trump")
