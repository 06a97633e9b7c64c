"""Loading, modelling, testing and analysing currency exchange rates with PySpark."""
