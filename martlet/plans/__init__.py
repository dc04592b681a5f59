"""Mart-specific plans: the load, calendar, views, dimensions, reports and checks."""
