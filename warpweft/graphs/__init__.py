"""Graph algorithms on a weighted adjacency matrix."""
