"""E-commerce pipelines for clickstream events, users, orders and their update feeds."""
