"""Readers and writers for CSV files, warehouse tables and versioned directories."""
