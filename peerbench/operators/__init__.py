"""Domain-agnostic DataFrame operators that remain distributed under data skew."""
