-- uses: applied_entries
SELECT * EXCLUDE (entry_id) FROM applied_entries
