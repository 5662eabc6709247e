-- with: acquisition_daily
SELECT date, daily_marketing_spend_try, daily_new_subscribers, daily_cac_try FROM acquisition_daily
