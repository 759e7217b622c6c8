"""ledgerlake: finance and operations analytics on Spark DataFrames.

Raw ledger, bank, order and receivable feeds are cleaned into staging
tables, modelled into dimensions, facts and KPI marts, reconciled one to
one, turned into features and scored by distributed models.  Every
operator is a function from DataFrames to a DataFrame.
"""

__version__ = "0.1.0"
