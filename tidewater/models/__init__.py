"""Warehouse models: ODS cleansing, dimensions, facts and marts."""
