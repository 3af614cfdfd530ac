"""Report plans over the enriched layers: revenue, customers, products,
payments, shipping and reviews, and the dashboard extracts and measures."""
