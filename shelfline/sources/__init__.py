"""Readers for CSV files, uploaded sheets, REST feeds and landed tables."""
