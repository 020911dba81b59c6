"""Work-finding and batch jobs built from the operators."""
