result AS (SELECT * FROM directory_lines WHERE NOT starts_with(line, 'File Creation Time:'))
