"""tidewater: Spark-native warehouse and analytics for a subscription shop.

Raw daily exports (users, addresses, subscriptions, orders, shipments, geography and a
wide marketing-spend sheet) are landed as day-partitioned stage tables, cleansed into
operational (ODS) tables, modelled into customer and subscription dimensions and order,
shipment and spend facts, and summarised into daily marts and KPI reports.

Every transformation is a function from DataFrames to a DataFrame built from Spark's
own operators, so Catalyst prunes columns, pushes filters into the Parquet scans and
adaptive execution sizes shuffles and handles skewed keys at run time.
"""

__version__ = "0.1.0"
