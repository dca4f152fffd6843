"""SQL statement of the trade cleaning job, for DuckDB over the input tables registered as views.

The estimators fit least-squares and logistic models, which DuckDB cannot state; the tests check them
against direct solutions of the same models on the cleaned table.
"""

# Prints with their parsed time, each trade once.
_TIMED = r"""
u AS (
  SELECT * FROM trades QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY received_at) = 1
),
p AS (SELECT *, regexp_replace(ts, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS s FROM u),
t AS (
  SELECT trade_id, symbol, venue,
         CASE WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}T')
                THEN coalesce(try_strptime(s, '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(s, '%Y-%m-%dT%H:%M:%SZ'))
              WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2} ')
                THEN coalesce(try_strptime(s, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(s, '%Y-%m-%d %H:%M:%S'))
              WHEN regexp_matches(s, '^\d{2}/\d{2}/\d{4} ') THEN try_strptime(s, '%m/%d/%Y %H:%M:%S')
              WHEN regexp_matches(s, '^\d+$') THEN epoch_ms(TRY_CAST(s AS BIGINT)) END AS ts,
         trade_size, price_change, bid_ask_spread, order_book_depth, volatility, liquidity_score, received_at
  FROM p
)
"""

TRADES_INGEST_SQL = f"""
WITH {_TIMED},
k AS (
  SELECT * EXCLUDE (received_at) FROM t
  WHERE ts IS NOT NULL
    AND trade_size IS NOT NULL AND NOT isnan(trade_size) AND price_change IS NOT NULL AND NOT isnan(price_change)
    AND bid_ask_spread IS NOT NULL AND NOT isnan(bid_ask_spread)
    AND order_book_depth IS NOT NULL AND NOT isnan(order_book_depth)
    AND volatility IS NOT NULL AND NOT isnan(volatility) AND liquidity_score IS NOT NULL AND NOT isnan(liquidity_score)
)
SELECT *, CAST(trade_size > (SELECT quantile_cont(trade_size, 0.5) FROM k) AS INTEGER) AS treated FROM k
"""

LATE_PRINT_REPORT_SQL = f"""
WITH {_TIMED},
d AS (
  SELECT venue, CAST(ts AS DATE) AS trade_date,
         (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay
  FROM t WHERE ts IS NOT NULL
)
SELECT venue, trade_date, count(*) AS prints, count(*) FILTER (delay > 3600) AS late_prints,
       count(*) FILTER (delay > 3600) / count(*) AS late_share,
       quantile_cont(delay, 0.5) FILTER (delay > 3600) AS median_delay_s,
       max(delay) FILTER (delay > 3600) AS max_delay_s
FROM d GROUP BY venue, trade_date
"""
