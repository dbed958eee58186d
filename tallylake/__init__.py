"""A PySpark finance lakehouse that builds a unified ledger from bank exports and replicates databases via CDC."""

__version__ = "0.1.0"
