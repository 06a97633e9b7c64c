"""Parse landed API responses, fetched rows and the currency list into typed rows."""
