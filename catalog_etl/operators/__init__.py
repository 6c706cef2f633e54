"""Table operators: response choice, page cut-off, unnesting, numbering, keys and flattening."""
