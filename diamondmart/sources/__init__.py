"""Feed readers, schema checks and the table storage the jobs write to."""
