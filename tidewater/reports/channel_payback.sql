-- with: channel_months, subscription_channels, order_parts
WITH earned AS (
    SELECT month, channel, order_date, items_total - discount_total + shipping_fee AS amount
    FROM order_parts JOIN subscription_channels USING (subscription_id)
    WHERE payment_status IN ('paid', 'DELIVERED') AND order_date <= DATE '2024-12-31'
),
spent AS (SELECT * FROM channel_months WHERE spend_try > 0 AND month <= DATE '2024-12-31'),
steps AS (
    SELECT s.month, s.channel, k, sum(amount) AS so_far
    FROM spent s CROSS JOIN range(0, 24) r(k)
    JOIN earned e ON e.month = s.month AND e.channel = s.channel AND order_date < s.month + to_months(CAST(k + 1 AS INTEGER))
    WHERE s.month + to_months(CAST(k AS INTEGER)) <= DATE '2024-12-31' GROUP BY ALL
)
SELECT s.month, s.channel, any_value(new_subscriptions) AS new_subscriptions, any_value(spend_try) AS spend_try,
       COALESCE(max_by(so_far, k), 0) AS revenue_try, COALESCE(max_by(so_far, k), 0) / any_value(spend_try) AS recovered_share,
       min(CASE WHEN so_far >= spend_try THEN k END) AS payback_months
FROM spent s LEFT JOIN steps t ON t.month = s.month AND t.channel = s.channel GROUP BY s.month, s.channel
