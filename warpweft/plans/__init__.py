"""Execution plan helpers, shared by all operators, that tolerate data skew and executor loss."""
