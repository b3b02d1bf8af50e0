-- Known-missing URLs the origin still does not serve with status 200.
SELECT DISTINCT line AS url FROM missing_lines
WHERE starts_with(line, 'http') AND line NOT IN (SELECT url FROM origin_files WHERE http_status = 200)
