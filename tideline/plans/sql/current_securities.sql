-- Latest version per ticker (exact copies count once), name trimmed.
SELECT upper(trim(ticker)) AS ticker,
       arg_max(regexp_replace(name, '^\s+|\s+$', '', 'g'), updated_at) AS name,
       arg_max(exchange, updated_at) AS exchange,
       arg_max(sector, updated_at) AS sector,
       arg_max(currency, updated_at) AS currency,
       arg_max(listed_on, updated_at) AS listed_on,
       arg_max(delisted_on, updated_at) AS delisted_on,
       max(updated_at) AS updated_at,
       count(DISTINCT updated_at) AS n_versions
FROM securities GROUP BY 1
