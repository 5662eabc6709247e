"""Column expressions shared by the models: document repair, JSON fields, dates."""
