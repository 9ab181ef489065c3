"""Writers for CSV files and database tables."""
