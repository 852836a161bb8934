-- with: silver
SELECT payment_type, CAST(round(sum(CAST(payment_value AS DECIMAL(38,6))), 2) AS DECIMAL(38,2)) AS total,
       count(*) AS n_payments
FROM silver_payments GROUP BY payment_type
