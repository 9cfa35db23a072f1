(file_name LIKE '%.txt' AND file_name NOT LIKE '%/%')
