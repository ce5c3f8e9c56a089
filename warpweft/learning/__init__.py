"""Machine learning on matrices: factorization, regression, classification and clustering."""
