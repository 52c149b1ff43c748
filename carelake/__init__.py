"""carelake: a Spark-native healthcare records warehouse.

Raw CSV deliveries of patients, encounters, conditions, organizations and
payers are parsed into typed bronze tables, cleaned into silver tables and
summarised by gold reports.  Everything is expressed with Spark DataFrames
and SQL so the same code runs on a laptop or a cluster.
"""

__all__ = ["schemas"]
