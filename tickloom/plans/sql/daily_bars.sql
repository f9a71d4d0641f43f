SELECT ticker, ts::DATE AS date,
    first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY ts, seq) AS close,
    coalesce(sum(size) FILTER (size > 0), 0)::BIGINT AS volume, count(*) AS n_trades
FROM ${valid_trades}
GROUP BY 1, 2
