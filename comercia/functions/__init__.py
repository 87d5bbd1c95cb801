"""Column expressions: timestamps, text rendering, money and seeded hashes.

Every function returns a native Spark ``Column``, so it runs inside whole-stage
code generation with no Python in the data path.
"""
