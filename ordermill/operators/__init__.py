"""DataFrame-to-DataFrame operators of the order load and its reports."""
