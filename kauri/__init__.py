"""kauri: a PySpark sales analytics engine.

It lands delimited sales files into raw and typed tables, checks an order-entry
extract against its declared rules, and answers business questions over a sales
star (totals, margins, lifetime values, shares, running totals, moving averages,
year-over-year comparisons and rankings). It also counts machine events per hour
in batch and streaming form, and prepares features, searches models and scores
sales lines with MLlib.

Everything is a DataFrame-in, DataFrame-out function. Catalyst plans the work;
there is no Python UDF on a hot path.
"""

__version__ = "0.1.0"
