"""Reading and writing tables, landing raw feeds and exporting documents."""
