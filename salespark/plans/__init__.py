"""Jobs: read a folder of export tables or a warehouse, run operators, write results."""
