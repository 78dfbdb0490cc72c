"""Domain-independent distributed operators that give exact results under data skew."""
