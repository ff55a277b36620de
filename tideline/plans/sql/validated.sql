-- Delivered bars with a cleaned ticker and the first validation rule broken (NULL when valid).
SELECT bar_id, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker, trade_date,
       open, high, low, close, adj_close, volume, batch_id, loaded_at,
       CASE
         WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR adj_close IS NULL THEN 'null_price'
         WHEN isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) OR isnan(adj_close) THEN 'nan_price'
         WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adj_close <= 0 THEN 'nonpositive_price'
         WHEN low > least(open, close) OR high < greatest(open, close) THEN 'inverted_range'
         WHEN isodow(trade_date) >= 6 THEN 'weekend'
       END AS reason
FROM price_bars
