"""Hourly airport weather: request planning, response parsing and joining observations to flights."""
