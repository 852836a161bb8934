-- with: silver, warehouse
SELECT * FROM fact_rows
