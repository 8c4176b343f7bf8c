"""A student table maintained from a change feed, and operations on its version history."""
