WITH labelled AS ${training_set}
SELECT feature_id, bar_id, ticker, date, label_date, target, cutoff,
    CASE WHEN date >= cutoff THEN 'test' WHEN label_date < cutoff THEN 'train' ELSE 'purged' END AS subset
FROM (
    SELECT *, (
        SELECT date FROM labelled QUALIFY row_number() OVER (ORDER BY date) = count(*) OVER () * 4 // 5 + 1
    ) AS cutoff
    FROM labelled
)
