SELECT * FROM lookalike_pairs
