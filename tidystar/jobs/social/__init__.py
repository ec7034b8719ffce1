"""Media usage survey jobs: cleaning, validation, the star schema and its reports."""
