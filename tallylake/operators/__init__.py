"""Generic DataFrame operators, independent of the finance domain."""
