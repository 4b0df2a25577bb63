"""DataFrame operators: normalisation, filters, costs, merges and checks."""
