"""Column expressions: counter ratios, outlier rules and strict JSON typing."""
