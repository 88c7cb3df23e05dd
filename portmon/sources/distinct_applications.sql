-- Client applications, each distinct row once.
SELECT DISTINCT TotalValue, req_id, req_date, inn FROM applications
