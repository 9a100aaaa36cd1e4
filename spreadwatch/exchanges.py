"""Payload formats and symbol conventions for the two exchanges."""

# One exchange sends tickers (BTCUSDT), the other one-minute candles (BTC-USD).
TICKER_EXCHANGE = "binance"
CANDLE_EXCHANGE = "coinbase"
EXCHANGES = (TICKER_EXCHANGE, CANDLE_EXCHANGE)

# Coins to collect when none are specified.
DEFAULT_COINS = ("BTC", "ETH", "SOL", "ADA", "DOGE")

# Symbol suffix for USD-quoted markets on each exchange. USDT is treated as USD.
DOLLAR = "USD"
DOLLAR_SUFFIX = {TICKER_EXCHANGE: "USDT", CANDLE_EXCHANGE: "-USD"}

# Candle interval in seconds, and the field order of a candle array.
CANDLE_SECONDS = 60
CANDLE_POSITIONS = ("time", "low", "high", "open", "close", "volume")

# Maximum number of candles returned per API call.
CANDLES_PER_CALL = 300

# Price table column -> (ticker payload field, candle payload field).
PAYLOAD_FIELDS = {
    "symbol": ("symbol", "product_id"),
    "open_price": ("openPrice", "open"),
    "high_price": ("highPrice", "high"),
    "low_price": ("lowPrice", "low"),
    "close_price": ("lastPrice", "close"),
    "volume": ("volume", "volume"),
}


def default_symbols(exchange: str) -> list[str]:
    """Return the USD market symbols for the default coins on ``exchange``."""
    return [coin + DOLLAR_SUFFIX[exchange] for coin in DEFAULT_COINS]
