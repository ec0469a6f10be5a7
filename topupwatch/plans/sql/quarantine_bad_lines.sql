SELECT line_id, file_name, reject_reason FROM screened WHERE origin = 'lines' AND reject_reason IS NOT NULL
