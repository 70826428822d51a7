"""Reports over the prepared tick table, each a function of DataFrames."""
