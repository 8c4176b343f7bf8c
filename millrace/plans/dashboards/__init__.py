"""Dashboard metrics: user activity, table-wide window reports and stock levels."""
