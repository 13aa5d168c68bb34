"""citysense: city sensor analytics on Spark DataFrames.

Operators are functions from DataFrames to DataFrames that compose with
``DataFrame.transform``. Jobs under ``citysense.plans`` read the raw tables
of a data folder and return result DataFrames.
"""

__version__ = "0.1.0"
