"""Column expressions: cleaning, text, vector and JSON functions.

All of them build JVM-side Spark expressions, so they run inside whole-stage
code generation and work unchanged on batch and streaming DataFrames.
"""
