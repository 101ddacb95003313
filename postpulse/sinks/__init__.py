"""Output sinks: delimited text, resumable dataset publishing and updatable tables."""
