"""Library tests. All prices, symbols and responses they generate are synthetic."""
