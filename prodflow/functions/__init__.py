"""Column functions: strict JSON records, field readers, envelope codec."""
