"""Reports on revenue, customers and products, computed from the fact table."""
