"""DataFrame operators: class statistics, masks, dependency, distances and input validation."""
