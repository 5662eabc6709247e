-- with: subscription_dim_rows
WITH life AS (
    SELECT COALESCE(end_date, DATE '2024-12-31') - start_date AS d, end_date IS NOT NULL AS ev
    FROM subscription_dim_rows
    WHERE start_date IS NOT NULL AND start_date <= DATE '2024-12-31'
      AND (end_date IS NULL OR end_date > start_date)
),
per_day AS (SELECT d, count(*) AS n, count(*) FILTER (WHERE ev) AS e FROM life GROUP BY d),
risk AS (SELECT d, e, sum(n) OVER (ORDER BY d DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk FROM per_day)
SELECT CAST(d AS INTEGER) AS day, CAST(at_risk AS BIGINT) AS at_risk, CAST(e AS BIGINT) AS events,
       product(1.0 - e / at_risk) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM risk WHERE e > 0
