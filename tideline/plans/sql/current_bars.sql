-- Current valid bar per (ticker, trade_date): latest loaded_at, then largest bar_id.
SELECT ticker, trade_date, open, high, low, close, adj_close, volume, batch_id, loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY loaded_at DESC, bar_id DESC) AS rn
  FROM validated
  WHERE reason IS NULL
)
WHERE rn = 1
