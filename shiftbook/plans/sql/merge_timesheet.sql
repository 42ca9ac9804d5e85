-- needs: merged_rows
SELECT * EXCLUDE (batch, action), action FROM merged_rows WHERE batch = 'usable'
