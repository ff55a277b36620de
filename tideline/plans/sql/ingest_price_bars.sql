SELECT * FROM current_bars
