"""Reference SQL (DuckDB dialect) for averages and crossover signals, used as test oracles."""

from tickweave.operators.quotes_sql import VALID_TICKS_SQL, valid_ticks_sql

def _PAIRS_FROM(ticks_sql: str) -> str:
    """Minute panes of ``ticks_sql``, trailing sums for slow 60 and fast 15,
    warm-up minute dropped, regime with ties to fast."""
    return f"""
WITH panes AS (
  SELECT Instrument, epoch_us(AskTime) // 60000000 AS m, sum(Ask) AS s, count(*) AS n
  FROM ({ticks_sql}) GROUP BY 1, 2
), sums AS (
  SELECT Instrument, m,
         sum(s) OVER slow AS ss, sum(n) OVER slow AS sn,
         sum(s) OVER fast AS fs, sum(n) OVER fast AS fn,
         row_number() OVER (PARTITION BY Instrument ORDER BY m) AS k
  FROM panes
  WINDOW slow AS (PARTITION BY Instrument ORDER BY m RANGE BETWEEN 59 PRECEDING AND CURRENT ROW),
         fast AS (PARTITION BY Instrument ORDER BY m RANGE BETWEEN 14 PRECEDING AND CURRENT ROW)
), pairs AS (
  SELECT Instrument, m, make_timestamp((m + 1) * 60000000) AS "end",
         (ss / sn)::DOUBLE AS slow_avg, (fs / fn)::DOUBLE AS fast_avg,
         CASE WHEN fs * sn >= ss * fn THEN 'fast' ELSE 'slow' END AS regime
  FROM sums WHERE k > 1
)
"""


_PAIRS = _PAIRS_FROM(VALID_TICKS_SQL)

AVERAGE_PAIRS_SQL = _PAIRS + 'SELECT Instrument, "end", slow_avg, fast_avg FROM pairs'

REGIMES_SQL = _PAIRS + 'SELECT Instrument, "end", slow_avg, fast_avg, regime FROM pairs'

CROSSOVER_SIGNALS_SQL = _PAIRS + """
SELECT Instrument, "end", slow_avg, fast_avg,
       CASE WHEN regime = 'fast' THEN 'BUY' ELSE 'SELL' END AS decision
FROM (SELECT *, lag(regime) OVER (PARTITION BY Instrument ORDER BY m) AS prev FROM pairs)
WHERE prev IS NOT NULL AND prev <> regime
"""

_PANES = f"""
panes AS (
  SELECT Instrument, epoch_us(AskTime) // 60000000 AS m, sum(Ask) AS s, count(*) AS n
  FROM ({VALID_TICKS_SQL}) GROUP BY 1, 2
)"""

# Windows [start, start + 15 min) for every minute start holding a tick.
SLIDING_AVERAGE_SQL = f"""
WITH {_PANES}, starts AS (
  SELECT DISTINCT Instrument, m - k AS st FROM panes, range(0, 15) r(k)
)
SELECT st.Instrument, make_timestamp(st.st * 60000000) AS start, make_timestamp((st.st + 15) * 60000000) AS "end",
       (sum(p.s) / sum(p.n))::DOUBLE AS ask_avg, sum(p.n) AS tick_count
FROM starts st JOIN panes p ON p.Instrument = st.Instrument AND p.m BETWEEN st.st AND st.st + 14
GROUP BY 1, 2, 3
"""

MULTI_SPAN_AVERAGES_SQL = f"""
WITH {_PANES}, spans AS (SELECT * FROM (VALUES (1), (5), (15), (60)) t(span))
SELECT o.Instrument, make_timestamp((o.m + 1) * 60000000) AS "end", sp.span::INTEGER AS span,
       (sum(p.s) / sum(p.n))::DOUBLE AS ask_avg, sum(p.n) AS tick_count
FROM panes o CROSS JOIN spans sp
JOIN panes p ON p.Instrument = o.Instrument AND p.m BETWEEN o.m - sp.span + 1 AND o.m
GROUP BY 1, 2, 3
"""

WARM_UP_INSTRUMENTS_SQL = f"""
WITH {_PANES}
SELECT Instrument, count(DISTINCT m - k) AS window_count, count(DISTINCT m - k) > 15 AS warmed
FROM panes, range(0, 15) r(k) GROUP BY 1
"""

_CURRENT = f"""
WITH {_PANES}, newest AS (
  SELECT Instrument, max(m) AS mx, count(*) AS minutes FROM panes GROUP BY 1
)
SELECT p.Instrument, make_timestamp((mx + 1 - 15) * 60000000) AS start, make_timestamp((mx + 1) * 60000000) AS "end",
       (sum(s) / sum(n))::DOUBLE AS ask_avg
FROM panes p JOIN newest USING (Instrument)
WHERE minutes >= 2 AND m > mx - 15 {{only}}
GROUP BY 1, 2, 3
"""

CURRENT_AVERAGE_SQL = _CURRENT.replace("{only}", "")

CURRENT_AVERAGE_SINGLE_SQL = ("SELECT start, \"end\", ask_avg FROM ("
                              + _CURRENT.replace("{only}", "AND p.Instrument = 'EURUSD.LQX'") + ")")

END_DATE_TEXT_SQL = f"""
WITH {_PANES}
SELECT Instrument, make_timestamp((m + 1) * 60000000) AS "end",
       strftime(make_timestamp((m + 1) * 60000000), '%Y-%m-%d %I:%M:%S') AS end_date
FROM panes
"""

CROSSOVER_JOB_SQL = ("SELECT Instrument, \"end\", slow_avg, fast_avg, '60' AS slow_window_span, "
                     "'15' AS fast_window_span, 'desk_alpha' AS userID, decision FROM ("
                     + CROSSOVER_SIGNALS_SQL + ")")

_BATCHED = f"""
arrival AS (
  SELECT *, (row_number() OVER (ORDER BY enqueuedTime, partition, sequenceNumber) - 1) // 500 AS batch_id
  FROM quote_messages
), ticks AS (
  SELECT * FROM ({valid_ticks_sql("arrival", ", batch_id")})
), batch_max AS (
  SELECT batch_id, max(AskTime) AS mx FROM ticks GROUP BY 1
), marks AS (
  SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - INTERVAL 10 MINUTE AS watermark
  FROM batch_max
)"""

LATE_TICKS_SQL = f"""
WITH {_BATCHED}
SELECT partition, sequenceNumber, Instrument, AskTime, batch_id, watermark
FROM ticks JOIN marks USING (batch_id) WHERE AskTime < watermark
"""

IN_ORDER_PAIRS_SQL = f"""
WITH arrivals AS (
  SELECT Instrument, epoch_us(AskTime) // 60000000 AS m, sum(Ask) AS s, count(*) AS n, max(enqueuedTime) AS arrived
  FROM ({VALID_TICKS_SQL}) GROUP BY 1, 2
), sums AS (
  SELECT Instrument, m, arrived,
         sum(s) OVER slow AS ss, sum(n) OVER slow AS sn, sum(s) OVER fast AS fs, sum(n) OVER fast AS fn,
         row_number() OVER (PARTITION BY Instrument ORDER BY m) AS k
  FROM arrivals
  WINDOW slow AS (PARTITION BY Instrument ORDER BY m RANGE BETWEEN 59 PRECEDING AND CURRENT ROW),
         fast AS (PARTITION BY Instrument ORDER BY m RANGE BETWEEN 14 PRECEDING AND CURRENT ROW)
), pairs AS (SELECT * FROM sums WHERE k > 1)
SELECT Instrument, make_timestamp((m + 1) * 60000000) AS "end", (ss / sn)::DOUBLE AS slow_avg,
       (fs / fn)::DOUBLE AS fast_avg, arrived,
       coalesce(m > max(m) OVER (PARTITION BY Instrument ORDER BY arrived, m
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS in_order
FROM pairs
"""
