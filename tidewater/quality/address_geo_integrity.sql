-- with: addresses_latest, neighborhoods_latest, cities_latest
WITH j AS (
    SELECT a._id, a._user, a._neighborhood, a._city, a._state, a._country,
           n._id AS nid, n._city AS ncity, c._id AS cid, c._state AS cstate, c._country AS ccountry
    FROM addresses_latest a
    LEFT JOIN neighborhoods_latest n ON n._id = a._neighborhood
    LEFT JOIN cities_latest c ON c._id = a._city
)
SELECT _id AS address_id, _user AS user_id, 'no_neighborhood' AS problem FROM j WHERE _neighborhood IS NULL
UNION ALL SELECT _id, _user, 'unknown_neighborhood' FROM j WHERE _neighborhood IS NOT NULL AND nid IS NULL
UNION ALL SELECT _id, _user, 'unknown_city' FROM j WHERE cid IS NULL
UNION ALL SELECT _id, _user, 'city_mismatch' FROM j WHERE nid IS NOT NULL AND ncity IS DISTINCT FROM _city
UNION ALL SELECT _id, _user, 'state_mismatch' FROM j WHERE cid IS NOT NULL AND cstate IS DISTINCT FROM _state
UNION ALL SELECT _id, _user, 'country_mismatch' FROM j WHERE cid IS NOT NULL AND ccountry IS DISTINCT FROM _country
