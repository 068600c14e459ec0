"""Jobs and the catalog of named queries over a folder of tables."""
