"""The audit trail of categories, files, runs and errors, with its maintenance jobs and reports."""
