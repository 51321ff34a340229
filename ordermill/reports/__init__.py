"""Business reports on the published orders: revenue, customers, products and returns."""
