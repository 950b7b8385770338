"""Fixed schemas applied on read; nothing is inferred."""

from pyspark.sql import types as T

# The 18 quote fields, in the order the feed writes them.
QUOTE_FIELDS = [
    "BidTime", "Last", "Type", "Bid", "TotalVolume", "High", "Instrument",
    "Spread", "TradeTime", "Low", "PercentChange", "NumberofTradesToday",
    "Ask", "Close", "Tick", "Open", "Change", "AskTime",
]

# Every quote field is parsed as nullable text; typing happens later.
QUOTE_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in QUOTE_FIELDS])

# The three fields the signal path computes on.
TICK_FIELDS = ["Instrument", "AskTime", "Ask"]
TICK_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in TICK_FIELDS])

QUOTE_TIME_FIELDS = ["BidTime", "TradeTime", "AskTime"]
QUOTE_DECIMAL_FIELDS = ["Bid", "Ask", "Last", "High", "Low", "Open", "Close",
                        "Spread", "Change", "PercentChange"]
QUOTE_INTEGER_FIELDS = ["TotalVolume", "NumberofTradesToday", "Tick"]

# Broker envelope as stored or delivered by a topic reader.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("sequenceNumber", T.LongType()),
    T.StructField("partition", T.StringType()),
    T.StructField("offset", T.StringType()),
    T.StructField("enqueuedTime", T.TimestampType()),
    T.StructField("body", T.BinaryType()),
])

# Social post payload.
POST_DATA_TYPE = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("author_id", T.StringType()),
])
POST_USER_TYPE = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("created_at", T.StringType()),
])
POST_INCLUDES_TYPE = T.StructType([
    T.StructField("users", T.ArrayType(POST_USER_TYPE)),
])
POST_RULE_TYPE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("tag", T.StringType()),
])
POST_SCHEMA = T.StructType([
    T.StructField("data", POST_DATA_TYPE),
    T.StructField("includes", POST_INCLUDES_TYPE),
    T.StructField("matching_rules", T.ArrayType(POST_RULE_TYPE)),
])

# Instrument universe of the quote feed: 24 currency pairs on the LQX venue.
LQX_INSTRUMENTS = [
    "EURUSD.LQX", "GBPUSD.LQX", "USDJPY.LQX", "AUDUSD.LQX", "USDCHF.LQX",
    "USDCAD.LQX", "NZDUSD.LQX", "EURGBP.LQX", "EURJPY.LQX", "GBPJPY.LQX",
    "EURCHF.LQX", "AUDJPY.LQX", "EURAUD.LQX", "GBPCHF.LQX", "CADJPY.LQX",
    "CHFJPY.LQX", "EURCAD.LQX", "AUDNZD.LQX", "NZDJPY.LQX", "GBPAUD.LQX",
    "USDSEK.LQX", "USDNOK.LQX", "USDPLN.LQX", "USDMXN.LQX",
]

# Exact price type: prices carry at most 8 decimals.
PRICE_TYPE = T.DecimalType(18, 8)
