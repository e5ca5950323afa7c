"""Reading the delivered feed, landing it as typed columns and checking delivered files."""
