"""Column expressions: text cleaning, exact rounding, cell parsers, fiscal calendar.

Everything here returns a ``Column`` built from Spark's native functions, so it
runs inside whole-stage code generation on the executors.
"""
