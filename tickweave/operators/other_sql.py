"""Reference SQL (DuckDB dialect) for words, run validation, posts and the archive, used as test oracles."""

from tickweave.operators.signals_sql import _PAIRS_FROM

# UTF-16 code units: code points plus one for each character outside the BMP.
_UTF16 = "length({c}) + length(regexp_replace({c}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g'))"

LONG_WORD_COUNT_SQL = f"SELECT count(word) AS long_words FROM word_samples WHERE {_UTF16.format(c='word')} > 3"

LONG_WORDS_SQL = f"SELECT sample_id, word FROM word_samples WHERE {_UTF16.format(c='word')} > 3"

UTF16_LENGTHS_SQL = f"""
SELECT sample_id, ({_UTF16.format(c='word')})::INTEGER AS utf16_length, length(word)::INTEGER AS code_points
FROM word_samples
"""

RUN_VALIDATION_SQL = r"""
SELECT run_id, reason = 'ok' AS valid, reason FROM (
  SELECT run_id,
    CASE WHEN env IS NULL OR user_id IS NULL OR slow_span IS NULL OR fast_span IS NULL OR instruments IS NULL
              THEN 'missing'
         WHEN lower(env) NOT IN ('test', 'prod') THEN 'env'
         WHEN NOT (regexp_full_match(slow_span, '[0-9]*') OR regexp_full_match(fast_span, '[0-9]*')) THEN 'spans'
         ELSE 'ok' END AS reason
  FROM signal_runs)
"""

_POSTS = """
SELECT *, CASE WHEN coalesce(try(json_valid(txt)) AND try(json_type(txt)) = 'OBJECT', false) THEN txt END AS doc
FROM (SELECT *, try(decode(body)) AS txt FROM post_messages)
"""

POST_USERS_SQL = f"""
SELECT json_extract_string(u, '$.id') AS id, json_extract_string(u, '$.username') AS username,
       json_extract_string(u, '$.name') AS name, json_extract_string(u, '$.created_at') AS created_at
FROM (SELECT unnest(CAST(json_extract(doc, '$.includes.users') AS JSON[])) AS u FROM ({_POSTS})
      WHERE json_type(doc, '$.includes.users') = 'ARRAY')
"""

POST_RULES_SQL = f"""
SELECT post_id, json_extract_string(r, '$.id') AS rule_id, json_extract_string(r, '$.tag') AS tag
FROM (SELECT json_extract_string(doc, '$.data.id') AS post_id,
             unnest(CAST(json_extract(doc, '$.matching_rules') AS JSON[])) AS r
      FROM ({_POSTS}) WHERE json_type(doc, '$.matching_rules') = 'ARRAY')
"""

POST_DEDUP_SQL = """
SELECT DISTINCT ON (partition, sequenceNumber) sequenceNumber, partition, "offset", enqueuedTime, body
FROM post_messages
"""

_ARCHIVE_TICKS = r"""
SELECT json_extract_string(e, '$.Instrument') AS Instrument,
       CASE WHEN regexp_full_match(json_extract_string(e, '$.AskTime'),
                                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(json_extract_string(e, '$.AskTime'), '%Y-%m-%d %H:%M:%S') END AS AskTime,
       CASE WHEN json_type(e, '$.Ask') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
                 OR (json_type(e, '$.Ask') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(e, '$.Ask'), '[+-]?[0-9]+(\.[0-9]+)?'))
            THEN TRY_CAST(json_extract_string(e, '$.Ask') AS DECIMAL(18,8)) END AS Ask
FROM (SELECT unnest(CAST(try(json(content)) AS JSON[])) AS e FROM quote_archive
      WHERE try(json_type(content)) = 'ARRAY')
WHERE json_type(e) = 'OBJECT'
"""

ARCHIVE_TICKS_SQL = f"""
SELECT * FROM ({_ARCHIVE_TICKS})
WHERE AskTime IS NOT NULL AND Ask IS NOT NULL
  AND Instrument IN ('EURUSD.LQX','GBPUSD.LQX','USDJPY.LQX','AUDUSD.LQX','USDCHF.LQX','USDCAD.LQX',
                     'NZDUSD.LQX','EURGBP.LQX','EURJPY.LQX','GBPJPY.LQX','EURCHF.LQX','AUDJPY.LQX',
                     'EURAUD.LQX','GBPCHF.LQX','CADJPY.LQX','CHFJPY.LQX','EURCAD.LQX','AUDNZD.LQX',
                     'NZDJPY.LQX','GBPAUD.LQX','USDSEK.LQX','USDNOK.LQX','USDPLN.LQX','USDMXN.LQX')
"""

ARCHIVE_SIGNALS_SQL = _PAIRS_FROM(ARCHIVE_TICKS_SQL) + """
SELECT Instrument, "end", slow_avg, fast_avg,
       CASE WHEN regime = 'fast' THEN 'BUY' ELSE 'SELL' END AS decision
FROM (SELECT *, lag(regime) OVER (PARTITION BY Instrument ORDER BY m) AS prev FROM pairs)
WHERE prev IS NOT NULL AND prev <> regime
"""
