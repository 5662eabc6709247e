-- Order fact, one row per export row: amounts from the quote-swapped price document.
SELECT
    _id AS order_id,
    _user AS customer_id,
    CAST(NULL AS VARCHAR) AS subscription_id,
    DATE '1970-01-01' + CAST(floor(epoch_us(TRY_CAST(
        CASE WHEN regexp_matches(trim(createdAt), '(Z|[+-]\d\d:?\d\d)$') THEN trim(createdAt)
             ELSE trim(createdAt) || 'Z' END AS TIMESTAMPTZ)) / 86400000000) AS INTEGER) AS order_date,
    items_total,
    discount_total,
    COALESCE(shipping, 0.0) AS shipping_fee,
    CASE WHEN status = 'paid' THEN items_total - discount_total + COALESCE(shipping, 0.0)
         ELSE 0.0 END AS net_revenue,
    status AS payment_status,
    ingest_date
FROM (
    SELECT *,
        TRY_CAST(CASE WHEN json_valid(pj) THEN json_extract_string(pj, '$.grossOriginalAmount') END AS DOUBLE) AS items_total,
        TRY_CAST(CASE WHEN json_valid(pj) THEN json_extract_string(pj, '$.grossPromoDiscountAmount') END AS DOUBLE) AS discount_total,
        TRY_CAST(CASE WHEN json_valid(pj) THEN json_extract_string(pj, '$.grossShippingAmount') END AS DOUBLE) AS shipping
    FROM (SELECT *, replace(price, '''', '"') AS pj FROM shop_orders)
)
