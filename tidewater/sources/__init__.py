"""Reading raw exports and writing warehouse tables."""
