-- Every non-NULL cell of the wide spend sheet, with the load that reported it.
SELECT
    Channel AS channel,
    CAST(strptime(ltrim(day_column, '_'), '%Y_%m_%d') AS DATE) AS spend_date,
    CAST(replace(CAST(cell AS VARCHAR), ',', '') AS DOUBLE) AS spend_amount,
    ingest_date AS load_date
FROM (UNPIVOT marketing_spend ON COLUMNS(* EXCLUDE (Channel, ingest_date))
      INTO NAME day_column VALUE cell)
WHERE cell IS NOT NULL
