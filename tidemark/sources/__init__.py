"""Reading and writing tables, CSV extract files and copy sets."""
