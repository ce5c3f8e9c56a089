"""Reports on operands and products: profiles, checksums, explanations and rankings."""
