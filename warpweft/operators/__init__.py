"""DataFrame operators for sparse matrix multiplication, including its stages and variants."""
