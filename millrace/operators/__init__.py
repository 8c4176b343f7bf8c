"""DataFrame transformations that have no built-in Spark equivalent."""
