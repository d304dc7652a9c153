"""DataFrame -> DataFrame operators: cleaning, staging, marts, reports, checks."""
