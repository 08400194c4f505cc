"""Generic DataFrame transformations that work on any table and are independent of the gazetteer."""
