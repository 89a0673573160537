"""DataFrame -> DataFrame operators: parsing, counters, state, detection, alerts."""
