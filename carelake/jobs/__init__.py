"""Refresh jobs that write the warehouse: bronze load, silver load, audit, views."""
