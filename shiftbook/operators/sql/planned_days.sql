-- needs: day_shifts, roster_entries
SELECT * FROM day_shifts SEMI JOIN roster_entries USING (master_ou, code, day)
