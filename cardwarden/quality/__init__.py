"""Data quality checks for feed deliveries and the warehouse tables built from them."""
