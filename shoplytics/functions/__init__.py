"""Column helpers, skew handling, exact ranking and run folders."""
