"""Reports and checks built from the silver layer, plus their run functions.

Each `run_<name>(spark, tables_dir)` reads the bronze tables stored as
Parquet in `tables_dir`, cleans them to silver and computes one result.
"""
