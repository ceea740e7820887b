"""Reading, validating and cleaning the inputs, and storing results."""
