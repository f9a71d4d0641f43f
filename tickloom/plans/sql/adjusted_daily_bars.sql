WITH raw AS ${daily_bars},
effects AS (
    SELECT a.ticker, a.ex_date,
        CASE a.kind WHEN 'split' THEN 1 / a.amount WHEN 'dividend' THEN 1 - a.amount / b.close END AS effect
    FROM ${standing_actions} a
    ASOF JOIN raw b ON a.ticker = b.ticker AND a.ex_date > b.date
),
factors AS (
    SELECT b.ticker, b.date, coalesce(product(e.effect), 1) AS factor
    FROM raw b
    LEFT JOIN effects e ON e.ticker = b.ticker AND e.ex_date > b.date AND e.effect > 0
    GROUP BY 1, 2
)
SELECT ticker, date, factor,
    open * factor AS open, high * factor AS high, low * factor AS low, close * factor AS close
FROM raw JOIN factors USING (ticker, date)
