"""Jobs: each reads the tables of a data folder, runs operators, and returns a DataFrame.

Every job takes ``(spark, folder, **parameters)``; parameters have the
defaults the dashboard and the query endpoints use.
"""
