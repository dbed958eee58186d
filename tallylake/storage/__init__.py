"""Storage for pipeline outputs: lake layers, keyed tables and scratch space."""
