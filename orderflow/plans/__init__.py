"""Jobs with side effects: they write tables and read back what they wrote."""
