"""Personnel jobs: views, divisions, transfer preferences, certifications and the org chart."""
