"""Police report jobs: the incident and location model, merges, data repairs and reporting."""
