"""Flat reports on sales, customers and shipping."""
