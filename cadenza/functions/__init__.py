"""Column expressions: zone-free time handling and table rules."""
