SELECT ticker, year, label, count(*) AS n_weeks FROM labelled GROUP BY ticker, year, label
