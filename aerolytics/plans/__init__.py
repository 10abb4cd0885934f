"""Flight jobs and reports, composed from the generic operators."""
