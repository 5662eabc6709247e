SELECT _id AS address_id, _user AS user_id, _city AS city_id, _state AS state_id, _country AS country_id, _neighborhood AS neighborhood_id, invoiceType AS invoice_type, ingest_date
FROM addresses
