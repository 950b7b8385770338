"""Reference SQL (DuckDB dialect) for the quote operators, used as test oracles.

Each constant states what a query returns over tables registered under
their own names; tests compare the Spark operators with them.
"""

def valid_ticks_sql(source: str = "quote_messages", carry: str = "") -> str:
    """Usable ticks read from ``source``; ``carry`` lists extra source columns
    (with a leading comma) to keep."""
    return r"""
WITH msgs AS (
  SELECT *, try(decode(body)) AS txt FROM {source}
), objs AS (
  SELECT *, coalesce(try(json_valid(txt)) AND try(json_type(txt)) = 'OBJECT', false) AS is_obj FROM msgs
), fields AS (
  SELECT partition, sequenceNumber, enqueuedTime {carry},
         json_extract_string(txt, '$.Instrument') AS Instrument,
         json_extract_string(txt, '$.AskTime') AS AskTimeText,
         json_extract_string(txt, '$.Ask') AS AskText,
         json_type(txt, '$.Ask') AS AskType
  FROM objs WHERE is_obj
), typed AS (
  SELECT partition, sequenceNumber, enqueuedTime {carry}, Instrument,
         CASE WHEN regexp_full_match(AskTimeText, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(AskTimeText, '%Y-%m-%d %H:%M:%S') END AS AskTime,
         CASE WHEN AskType IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
                   OR (AskType = 'VARCHAR' AND regexp_full_match(AskText, '[+-]?[0-9]+(\.[0-9]+)?'))
              THEN TRY_CAST(AskText AS DECIMAL(18,8)) END AS Ask
  FROM fields
  WHERE Instrument IN ('EURUSD.LQX','GBPUSD.LQX','USDJPY.LQX','AUDUSD.LQX','USDCHF.LQX','USDCAD.LQX',
                       'NZDUSD.LQX','EURGBP.LQX','EURJPY.LQX','GBPJPY.LQX','EURCHF.LQX','AUDJPY.LQX',
                       'EURAUD.LQX','GBPCHF.LQX','CADJPY.LQX','CHFJPY.LQX','EURCAD.LQX','AUDNZD.LQX',
                       'NZDJPY.LQX','GBPAUD.LQX','USDSEK.LQX','USDNOK.LQX','USDPLN.LQX','USDMXN.LQX')
)
SELECT * FROM typed WHERE AskTime IS NOT NULL AND Ask IS NOT NULL
""".format(source=source, carry=carry)


# Usable ticks of the 24 LQX instruments: JSON-object body, exact-case
# Instrument in the list, AskTime 'yyyy-MM-dd HH:mm:ss' naming a real time,
# Ask a decimal number (bare, or quoted plain decimal).
VALID_TICKS_SQL = valid_ticks_sql()

PRICE_SERIES_SQL = f"""
SELECT Instrument, AskTime, Ask FROM ({VALID_TICKS_SQL})
"""

TUMBLING_AVERAGE_SQL = f"""
SELECT Instrument, time_bucket(INTERVAL 1 MINUTE, AskTime) AS start,
       time_bucket(INTERVAL 1 MINUTE, AskTime) + INTERVAL 1 MINUTE AS "end",
       avg(Ask)::DOUBLE AS ask_avg, count(*) AS tick_count
FROM ({VALID_TICKS_SQL}) GROUP BY 1, 2
"""

DISTINCT_INSTRUMENTS_SQL = r"""
SELECT DISTINCT json_extract_string(txt, '$.Instrument') AS Instrument
FROM (SELECT try(decode(body)) AS txt FROM quote_messages)
WHERE coalesce(try(json_valid(txt)) AND try(json_type(txt)) = 'OBJECT', false)
  AND json_extract_string(txt, '$.Instrument') IS NOT NULL
"""

MESSAGE_DEDUP_SQL = """
SELECT DISTINCT ON (partition, sequenceNumber) sequenceNumber, partition, "offset", enqueuedTime, body
FROM quote_messages
"""

# JSON-object bodies with their text; other bodies are left out.
_OBJECTS = r"""
SELECT *, try(decode(body)) AS txt FROM quote_messages
"""

_IS_OBJECT = "coalesce(try(json_valid(txt)) AND try(json_type(txt)) = 'OBJECT', false)"

_TIME = r"""CASE WHEN regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime({f}, '%Y-%m-%d %H:%M:%S') END"""

QUOTE_TIME_PARSE_SQL = f"""
SELECT partition, sequenceNumber,
       {_TIME.format(f="CASE WHEN ok THEN json_extract_string(txt, '$.BidTime') END")} AS BidTime,
       {_TIME.format(f="CASE WHEN ok THEN json_extract_string(txt, '$.TradeTime') END")} AS TradeTime,
       {_TIME.format(f="CASE WHEN ok THEN json_extract_string(txt, '$.AskTime') END")} AS AskTime
FROM (SELECT *, {_IS_OBJECT} AS ok FROM ({_OBJECTS}))
"""


def _number(field: str, target: str, pattern: str) -> str:
    value = f"json_extract_string(txt, '$.{field}')"
    kind = f"json_type(txt, '$.{field}')"
    return (f"CASE WHEN ok AND ({kind} IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') "
            f"OR ({kind} = 'VARCHAR' AND regexp_full_match({value}, '{pattern}'))) "
            f"THEN TRY_CAST({value} AS {target}) END AS {field}")


QUOTE_NUMBER_PARSE_SQL = "SELECT partition, sequenceNumber, " + ", ".join(
    [_number(f, "DOUBLE", r"[+-]?[0-9]+(\.[0-9]+)?") for f in
     ["Bid", "Ask", "Last", "High", "Low", "Open", "Close", "Spread", "Change", "PercentChange"]]
    + [_number(f, "BIGINT", "[+-]?[0-9]+") for f in ["TotalVolume", "NumberofTradesToday", "Tick"]]
) + f" FROM (SELECT *, {_IS_OBJECT} AS ok FROM ({_OBJECTS}))"

QUOTE_VALIDATION_SQL = f"""
SELECT partition, sequenceNumber, enqueuedTime,
  CASE WHEN txt IS NULL AND body IS NOT NULL THEN 'bad_json'
       WHEN body IS NULL OR trim(txt, ' \t\n\r') = '' THEN 'empty'
       WHEN NOT ok THEN 'bad_json'
       WHEN json_extract_string(txt, '$.Instrument') IS NULL OR json_extract_string(txt, '$.Instrument') = ''
            THEN 'no_instrument'
       WHEN ({_TIME.format(f="json_extract_string(txt, '$.AskTime')")}) IS NULL THEN 'bad_time'
       WHEN NOT coalesce(json_type(txt, '$.Ask') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
                 OR (json_type(txt, '$.Ask') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(txt, '$.Ask'), '[+-]?[0-9]+(\\.[0-9]+)?')), false)
            THEN 'bad_price'
       ELSE 'ok' END AS status
FROM (SELECT *, {_IS_OBJECT} AS ok
      FROM (SELECT DISTINCT ON (partition, sequenceNumber) * , try(decode(body)) AS txt FROM quote_messages))
"""

SINGLE_INSTRUMENT_TICKS_SQL = f"""
SELECT AskTime, Ask FROM ({VALID_TICKS_SQL}) WHERE Instrument = 'EURUSD.LQX'
"""

RAW_MESSAGE_ARCHIVE_SQL = """
SELECT CAST(enqueuedTime AT TIME ZONE 'UTC' AS DATE) AS enqueued_date, partition,
       count(*) AS message_count, coalesce(sum(octet_length(body)), 0)::BIGINT AS body_bytes
FROM quote_messages GROUP BY 1, 2
"""
