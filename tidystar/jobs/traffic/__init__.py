"""Traffic collision jobs: the eight-table model, revisions, deletes and reports."""
