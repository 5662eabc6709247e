-- with: channel_months
SELECT month, channel, clicks, new_subscriptions, spend_try, cac_try FROM channel_months
