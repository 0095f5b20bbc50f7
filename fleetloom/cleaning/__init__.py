"""Clean and validate the raw feeds, recording a reason for every rejected row.

Each feed has a `parse_*` function that only parses values, a `validate_*` function that adds a
`corruption_reason` column (null for valid rows), and functions that split the validated rows
into the clean and quarantine tables.
"""
