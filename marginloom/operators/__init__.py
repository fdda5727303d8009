"""Domain-agnostic relational operators that are resilient to data skew."""
