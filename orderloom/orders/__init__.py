"""The steps of the order job, each exposed as a table so that its output can be inspected."""
