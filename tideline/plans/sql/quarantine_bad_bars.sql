SELECT bar_id, ticker, trade_date, batch_id, loaded_at, reason FROM validated WHERE reason IS NOT NULL
