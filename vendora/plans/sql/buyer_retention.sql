-- with: silver,
bought AS (SELECT customer_unique_id AS buyer, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS bought_in
           FROM silver_orders JOIN silver_customers USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL),
cohorts AS (SELECT buyer, min(bought_in) AS cohort_month FROM bought GROUP BY buyer),
sizes AS (SELECT cohort_month, count(*) AS everyone FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, bought_in) AS INTEGER) AS months_later,
       count(DISTINCT buyer) AS buyers, count(DISTINCT buyer) / any_value(everyone) AS retention
FROM bought JOIN cohorts USING (buyer) JOIN sizes USING (cohort_month) GROUP BY ALL
