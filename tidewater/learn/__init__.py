"""Models trained and applied with Spark: churn risk, spend response, revenue forecast
and customer segments."""
