"""Job entry points. Each job reads its inputs from paths, writes its result and returns it.

Jobs never overwrite or delete existing data. Output directories must be new or empty, and stored
tables change only by appending new versions.
"""
