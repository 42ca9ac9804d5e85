-- needs: log_failures
SELECT * FROM failures UNION ALL SELECT * FROM log_failures
