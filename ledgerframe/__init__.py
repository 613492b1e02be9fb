"""ledgerframe: management accounting on Spark DataFrames.

Monthly workbooks, hand-kept sheets and ledger extracts are ingested under
column contracts, loaded idempotently, and turned into a profit-and-loss
statement per organisation node with plan, prior-year and fiscal
year-to-date views.  Every operator is a function from DataFrames to a
DataFrame; the organisation is data (see
``ledgerframe.plans.statement.organisation``).
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
