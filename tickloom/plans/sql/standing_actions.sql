SELECT *
FROM (
    SELECT * FROM corporate_actions
    QUALIFY row_number() OVER (PARTITION BY ticker, ex_date, kind ORDER BY action_id DESC) = 1
)
WHERE ex_date IS NOT NULL AND isfinite(amount) AND amount > 0
