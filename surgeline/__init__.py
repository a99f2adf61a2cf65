"""surgeline: Spark-native analytics for operational pressure data of a health and care system.

The library reads long-format metric readings, emergency-department visits, ambulance incidents,
raw reporting-interface responses and forecast scores, and turns them into profiles, rolling
performance series, breach labels, escalation scores, model features and model evaluations.
Every job is a DataFrame function: it takes DataFrames (or a folder of tables) and returns a lazy
DataFrame that Spark plans and runs on the cluster.
"""

__version__ = "0.1.0"
