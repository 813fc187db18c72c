"""Column expressions: every rule of the hit log as a native Spark expression.

Nothing here runs Python per row; each function returns a ``Column`` that
Catalyst compiles into the surrounding projection.
"""
