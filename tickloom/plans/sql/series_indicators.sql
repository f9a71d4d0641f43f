-- Reads the caller's `series`: a unique `id`, its `ticker`, the `moment` that orders it, and a `price`.
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER w AS position, last_value(price IGNORE NULLS) OVER w AS filled,
        count(price) OVER w AS price_no
    FROM series
    WINDOW w AS (PARTITION BY ticker ORDER BY moment, id)
),
prices AS MATERIALIZED (
    SELECT ticker, price_no, price, position - lag(position) OVER (PARTITION BY ticker ORDER BY position) AS k
    FROM numbered
    WHERE price IS NOT NULL
),
smoothed AS (
    SELECT ticker, price_no, price AS ema_10, price AS ema_20, price AS ema_50 FROM prices WHERE price_no = 1
    UNION ALL
    SELECT p.ticker, p.price_no,
        (pow(9 / 11, k) * ema_10 + 2 / 11 * price) / (pow(9 / 11, k) + 2 / 11),
        (pow(19 / 21, k) * ema_20 + 2 / 21 * price) / (pow(19 / 21, k) + 2 / 21),
        (pow(49 / 51, k) * ema_50 + 2 / 51 * price) / (pow(49 / 51, k) + 2 / 51)
    FROM smoothed s
    JOIN prices p ON p.ticker = s.ticker AND p.price_no = s.price_no + 1
),
moves AS (
    SELECT *, filled / nullif(lag(filled) OVER (PARTITION BY ticker ORDER BY position), 0) - 1 AS move
    FROM numbered
    LEFT JOIN smoothed USING (ticker, price_no)
)
SELECT id, ticker, moment,
    if(count(price) OVER (w ROWS 9 PRECEDING) = 10, avg(price) OVER (w ROWS 9 PRECEDING), NULL) AS sma_10,
    if(count(price) OVER (w ROWS 19 PRECEDING) = 20, avg(price) OVER (w ROWS 19 PRECEDING), NULL) AS sma_20,
    if(count(price) OVER (w ROWS 49 PRECEDING) = 50, avg(price) OVER (w ROWS 49 PRECEDING), NULL) AS sma_50,
    ema_10, ema_20, ema_50, move AS daily_return,
    if(count(move) OVER (w ROWS 19 PRECEDING) = 20, stddev_samp(move) OVER (w ROWS 19 PRECEDING), NULL)
        AS volatility_20
FROM moves
WINDOW w AS (PARTITION BY ticker ORDER BY position)
