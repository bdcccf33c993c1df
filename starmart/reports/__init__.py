"""Business reports on revenue, delivery, territories, clients and market baskets."""
