"""Analytics on the warehouse: punctuality, weather impact and the route network."""
