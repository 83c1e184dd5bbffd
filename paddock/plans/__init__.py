"""Jobs composed from the operators: curation, marts, refreshes, analytics and reports."""
