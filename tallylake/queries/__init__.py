"""Job entry points: functions of (spark, data_dir) that run on a directory of input tables.

Jobs that write tables use a fresh lake in the shared checkpoint directory. Streaming jobs replay
archived rows as incoming files. Each module has a companion ``<module>_sql`` with equivalent
DuckDB SQL, which the tests use as a reference.
"""
