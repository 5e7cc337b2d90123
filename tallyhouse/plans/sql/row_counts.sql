SELECT * EXCLUDE (first_date, last_date) FROM dq_overview
