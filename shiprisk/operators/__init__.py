"""DataFrame -> DataFrame operators. Column names are arguments; nothing here
collects row-level data to the driver."""
