"""Table operators: selection, de-duplication, geometry, spatial lookup, tagging and aggregation."""
