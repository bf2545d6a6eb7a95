"""Reports on the price history. Counts are exact, and means do not depend on the order of summation."""
