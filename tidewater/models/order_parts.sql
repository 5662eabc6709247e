-- with: fact_order_latest
-- Each order's latest export, its amounts divided among the subscriptions of its lines.
WITH lines AS (
    SELECT _order, _subscription, CASE WHEN isfinite(grossAmount) AND grossAmount > 0 THEN grossAmount ELSE 0 END AS amount
    FROM order_items QUALIFY row_number() OVER (PARTITION BY _id ORDER BY ingest_date DESC) = 1
),
totals AS (
    SELECT _order, sum(amount) AS total, count(DISTINCT _subscription) + max(CAST(_subscription IS NULL AS INTEGER)) AS parts
    FROM lines GROUP BY _order
),
shares AS (
    SELECT _order, _subscription, CASE WHEN any_value(total) > 0 THEN sum(amount) / any_value(total)
                                       ELSE 1.0 / any_value(parts) END AS share
    FROM lines JOIN totals USING (_order) GROUP BY _order, _subscription
)
SELECT order_id, customer_id, _subscription AS subscription_id, order_date,
       items_total * COALESCE(share, 1) AS items_total, discount_total * COALESCE(share, 1) AS discount_total,
       shipping_fee * COALESCE(share, 1) AS shipping_fee, net_revenue * COALESCE(share, 1) AS net_revenue, payment_status
FROM fact_order_latest LEFT JOIN shares ON _order = order_id
