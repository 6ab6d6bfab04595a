"""Constants shared across the package."""

# Indicator periods of the feature bank: 6 through 26 bars inclusive.
PERIODS = tuple(range(6, 27))

# Class codes of the extrema and crossover labels.
SELL, BUY, HOLD = 0, 1, 2

# Raw bar columns in stored order, and their Spark SQL types.
BAR_COLUMNS = (
    ("symbol", "STRING"),
    ("ts", "TIMESTAMP_NTZ"),
    ("open", "DOUBLE"),
    ("high", "DOUBLE"),
    ("low", "DOUBLE"),
    ("close", "DOUBLE"),
    ("adjusted_close", "DOUBLE"),
    ("volume", "BIGINT"),
    ("dividend_amount", "DOUBLE"),
    ("split_coefficient", "DOUBLE"),
    ("source_file", "STRING"),
    ("ingested_at", "TIMESTAMP"),
)
PRICE_COLUMNS = ("open", "high", "low", "close", "adjusted_close", "volume",
                 "dividend_amount", "split_coefficient")

# Indicator families of the feature bank, in bank order, with the column prefix each uses.
BANK_FAMILIES = ("rsi", "wr", "mfi", "roc", "cmf", "cmo", "wma", "hma", "trix", "cci",
                 "dpo", "kst", "dmi", "bb", "fi", "kdjk", "eom", "rsv")
BANK_RAW = ("open", "high", "low", "close", "adjusted_close", "volume")

# Rows per block when a symbol's series is cut for parallel window work. A block is one
# task; series longer than this are split across tasks with overlapping warm-up rows.
DEFAULT_BLOCK_ROWS = 1 << 16

# Warm-up rows that bounded indicators need before a row (KST reaches 44 rows back).
BOUNDED_LOOKBACK = 45
