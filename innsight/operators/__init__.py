"""Reusable DataFrame operators: key-guarded inserts, validation, surrogate
keys, type-2 history, interval logic, ranking, graph components and sketches."""
