"""Generic DataFrame operators, parameterized by column name and free of business logic."""
