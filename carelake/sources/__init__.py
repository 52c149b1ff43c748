"""Where bronze rows come from: stored Parquet tables and delivered CSV lines."""
